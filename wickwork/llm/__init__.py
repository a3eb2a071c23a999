"""Preparing text for language-model training: extraction, filters, deduplication, decontamination and mixing."""
