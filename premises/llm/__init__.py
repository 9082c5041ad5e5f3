"""Corpus preparation: de-duplication, decontamination, scanning, labelling and mixing of training text."""
