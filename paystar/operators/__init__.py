"""Relational building blocks of the payroll warehouse: the star schema,
reports, data-quality checks and record versioning."""
