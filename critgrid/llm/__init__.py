"""Text-corpus jobs for preparing training data: filtering, deduplication, decontamination and tokenizing."""
