"""Operations on text corpora: quality, secrets, near duplicates, tokens, licences, packing, personal data and shards."""
