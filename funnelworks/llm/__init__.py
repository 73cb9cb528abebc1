"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with an integer ``doc_id`` column and a ``text`` column, and share these conventions:

- A null text is treated as empty. A null id is a valid id and sorts first.
- Reports have one row per input row, so duplicates are preserved and empty input produces empty output.
- Other columns are never read, regardless of their names.
- Texts are never truncated. Tasks process a few megabytes at a time; a longer text is processed on its own
  and can use up to about 30 times its size in memory.
"""

from funnelworks.session import register_pickle_by_value

register_pickle_by_value(__name__)
