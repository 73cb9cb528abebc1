"""Resolve links against a base URL, strictly following RFC 3986, section 5.2.

The standard library's ``urljoin`` is unsuitable: it lowercases schemes, drops empty path segments and empty
queries, and does not resolve references for unknown schemes.
"""

import re

from funnelworks.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Captures scheme, authority, path and query with their delimiters, to distinguish empty components from missing ones.
_URL_PATTERN = r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"


def _remove_dot_segments(path: str) -> str:
    segments = re.findall(r"/[^/]*|[^/]+", re.sub(r"\A(?:\.\.?(?:/|\Z))+", "", path))
    output_segments: list[str] = []
    for segment in segments:
        if segment == "/..":
            del output_segments[-1:]
        elif segment != "/.":
            output_segments.append(segment)
    return "".join(output_segments) + (
        "/" if segments[-1:] in (["/."], ["/.."]) else ""
    )


def resolve_url(base_url: str | None, reference: str) -> str | None:
    """Resolve ``reference`` against ``base_url``, dropping the fragment. Return None if neither has a scheme."""
    scheme, authority, path, query = re.match(_URL_PATTERN, reference).groups("")
    base_scheme, base_authority, base_path, base_query = re.match(
        _URL_PATTERN, base_url or ""
    ).groups("")
    if not (scheme or base_scheme):
        return None
    if not (scheme or authority):
        authority = base_authority
        if not path:
            return base_scheme + authority + base_path + (query or base_query)
        if not path.startswith("/"):
            path = (
                base_path[: base_path.rfind("/") + 1] or ("/" if authority else "")
            ) + path
    return (scheme or base_scheme) + authority + _remove_dot_segments(path) + query
