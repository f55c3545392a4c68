"""Column expressions: key cleaning, date parsing, spend and source order."""

from paystar.functions.columns import (clean_borough, clean_id,
                                       first_in_source_order, key_text,
                                       period_date, source_order, spend,
                                       start_date, sum_or_zero)

__all__ = ["clean_borough", "clean_id", "first_in_source_order", "key_text",
           "period_date", "source_order", "spend", "start_date", "sum_or_zero"]
