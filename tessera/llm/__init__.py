"""Operations for preparing text corpora: deduplication, decontamination, scoring and tokenising."""
