"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Words are delimited by ASCII whitespace.
Each operator documents how it handles nulls, empty texts, ties and duplicate rows. All operators read texts of any
length without truncation and return no rows for empty input.
"""
