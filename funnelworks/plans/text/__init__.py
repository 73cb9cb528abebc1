"""Text processing jobs for corpora of web pages, documents and words."""
