"""URL allowlists and blocklists, using a broadcast trie of reversed host labels and path segments.

A lookup traverses only the URL's own labels and segments, regardless of list size. There is no
shuffle, so data skew by host is not a concern.
"""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, translate

from candlemill.llm.arrays import to_strings
from candlemill.llm.columns import as_text, with_computed_columns

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARACTERS = 16 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SEGMENT = re.compile(r"[^/]*+/")
_ROOT = 0


@dataclass(frozen=True)
class RuleTrie:
    """A trie with integer node ids, keyed by host labels (right to left) and then path segments.

    A segment includes its trailing slash, so it never collides with a label. ``entries`` maps each
    node to the rules that end there, keyed by the path suffix after the last slash.
    """

    edges: dict[tuple[int, str], int]
    entries: dict[int, dict[str, tuple[str, str]]]

    @classmethod
    def of(cls, allow: Iterable[str], block: Iterable[str]) -> "RuleTrie":
        """Build a trie from rules like ``example.org/news/``. A rule in both lists blocks."""
        trie, total_chars = cls({}, {}), 0
        for verdict, rules in ((ALLOW, allow), (BLOCK, block)):
            for rule in rules:
                total_chars += len(rule)
                if total_chars > MAX_RULE_CHARACTERS:
                    raise ValueError(
                        f"Rules hold at most {MAX_RULE_CHARACTERS} characters"
                    )
                trie._add(rule, verdict)
        return trie

    def _add(self, rule: str, verdict: str) -> None:
        host, slash, rest = rule.partition("/")
        host = host.translate(_LOWER_CASE)
        path = slash + rest
        if not host or path.startswith("//") and host.endswith(":"):
            raise ValueError(f"A rule starts with a host, without a scheme: {rule!r}")
        node = _ROOT
        for token in [*reversed(host.split(".")), *_split_path_segments(path)]:
            node = self.edges.setdefault((node, token), len(self.edges) + 1)
        self.entries.setdefault(node, {})[path.rpartition("/")[2]] = (
            host + path,
            verdict,
        )

    def longest_match(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the longest matching rule and its verdict, preferring the longer host on a tie."""
        best_match, node = None, _ROOT
        for label in reversed(host.split(".")):
            if (node := self.edges.get((node, label))) is None:
                break
            for entry in self._along(node, path):
                if best_match is None or len(entry[0]) >= len(best_match[0]):
                    best_match = entry
        return best_match

    def _along(self, node: int | None, path: str) -> Iterator[tuple[str, str]]:
        """Yield the rules under a host node whose path is a prefix of ``path``."""
        for segment in [*_split_path_segments(path), path.rpartition("/")[2]]:
            for segment_prefix, entry in self.entries.get(node, {}).items():
                if segment.startswith(segment_prefix):
                    yield entry
            if (node := self.edges.get((node, segment))) is None:
                return


def _split_path_segments(path: str) -> list[str]:
    return _SEGMENT.findall(path, 0, path.rfind("/") + 1)


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    allow: Iterable[str] = (),
    block: Iterable[str] = (),
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, longest matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. If no
    rule matches, ``rule`` is null and ``verdict`` is ``default``. A URL that is null or lacks
    ``://`` has an empty host and path. Hosts retain any port and user info, and an empty path does
    not match the prefix ``/``. Raises ``ValueError`` if the rules exceed ``MAX_RULE_CHARACTERS`` in
    total, which limits the broadcast size.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict is {ALLOW!r} or {BLOCK!r}")
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(
        vars(RuleTrie.of(allow, block))
    )

    def match_batch(paths: pa.Array, hosts: pa.Array) -> list[tuple[str | None, ...]]:
        matches = map(
            RuleTrie(**broadcast_trie.value).longest_match,
            to_strings(hosts),
            to_strings(paths),
        )
        return list(zip(*(match or (None, default) for match in matches), strict=True))

    parsed_pages = pages.withColumns(
        {"host": url_host(as_text(url)), "path": url_path(as_text(url))}
    )
    inputs = [col("path"), col("host")]
    return with_computed_columns(
        parsed_pages, inputs, "rule string, verdict string", lambda: match_batch
    )
