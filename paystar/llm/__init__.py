"""Operations for preparing large text corpora: counting, cleaning, deduplicating,
scoring, mixing and packing documents, and searching their embeddings."""
