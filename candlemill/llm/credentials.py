"""Secret scanning that links the parts of multipart credentials, without Python UDFs.

Strong matches are always reported. Weak matches, such as a user name, an address or a
random-looking token, are harmless unless a complementary part is nearby. They are interval-joined
with the other parts in their scope, and reported only if the join finds a match. A scope ends at a
blank line or an ``[ini]`` section heading. Distances exclude intervening candidates, so a long
session token does not separate a key from its id.

Texts without any candidate secret are never shuffled.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from candlemill.llm.columns import as_text, private_name
from candlemill.llm.spans import replace_spans
from candlemill.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_GAP = 200
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class PartRule:
    """A Java regex rule for one kind of credential part.

    Matches are leftmost and do not overlap. The part is the pattern's only capturing group, which
    must end the match; parts shorter than ``min_length`` are dropped. A part is weak if the rule
    ``needs`` other roles, one of which must then occur near it. ``hints`` is an optional substring
    prefilter: every match must contain a hint, and texts without any are skipped.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    hints: tuple[str, ...] = ()

    def occurs_in(self, text: Column) -> Column:
        """Return whether the pattern matches anywhere in ``text``."""
        passes_prefilter = reduce(
            operator.or_, map(text.contains, self.hints), lit(not self.hints)
        )
        return passes_prefilter & text.rlike(self.pattern)


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_SECRET_NAMES = r"password|passwd|secret|token|api_?key"
_ACCOUNT_NAMES = r"user(?:_?name|_?id)?|login|uid|(?:client|account|access_?key)_?id"
_HOST_NAMES = r"host(?:name)?|server|endpoint"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]{1,5})?"
_BASE64 = r"[A-Za-z0-9+/]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*?[{char_range}])" for char_range in ("0-9", "A-Z", "a-z")
)
_ASSIGNED, _IN_URL = (":", "="), ("://",)

RULES = (
    PartRule(
        "assign",
        SECRET,
        rf"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}({_VALUE}+)",
        6,
        hints=_ASSIGNED,
    ),
    PartRule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", hints=("AKIA",)),
    PartRule("hex", SECRET, r"([0-9a-f]{24,})"),
    PartRule(
        "opaque",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{24}}){_MIXED_CHARS_LOOKAHEAD}({_BASE64}++={{0,2}})",
        needs=(IDENTIFIER,),
    ),
    PartRule(
        "short_assign",
        SECRET,
        rf"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}({_VALUE}{{1,5}})(?!{_VALUE})",
        needs=(IDENTIFIER, ENDPOINT),
        hints=_ASSIGNED,
    ),
    PartRule(
        "passcode",
        SECRET,
        rf"(?i)(?<![a-z])(?:pwd|pass|passphrase|pin){_ASSIGNMENT_OPERATOR}({_VALUE}+)",
        needs=(IDENTIFIER, ENDPOINT),
        hints=_ASSIGNED,
    ),
    PartRule(
        "url_password",
        SECRET,
        r"://[^\s/:@]*+:([^\s/@\[]++)(?=@)",
        needs=(IDENTIFIER, ENDPOINT),
        hints=_IN_URL,
    ),
    PartRule(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:{_ACCOUNT_NAMES}){_ASSIGNMENT_OPERATOR}([A-Za-z0-9@_.-]+)",
        needs=(SECRET,),
        hints=_ASSIGNED,
    ),
    PartRule(
        "url_user",
        IDENTIFIER,
        r"://([^\s/:@\[]++)(?=:[^\s/@]++@)",
        needs=(SECRET,),
        hints=_IN_URL,
    ),
    PartRule(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:://(?:[^\s/@]*+@)?|(?<![a-z])(?:{_HOST_NAMES}){_ASSIGNMENT_OPERATOR})({_HOST})(?!://)",
        needs=(SECRET,),
        hints=_ASSIGNED,
    ),
)

_SCOPE_END = PartRule(
    "scope", "scope", r"(\n[\x20\t\r]*+(?:\n|\[[\w .-]++\](?=\r?\n)))"
)
_FINDINGS_TYPE = (
    "array<struct<kind:string,role:string,start:long,end:long,linked:boolean>>"
)


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[PartRule] = RULES,
    max_gap: int = MAX_GAP,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each full text, ordered by start and rule.

    Each finding has a ``kind`` and ``role``, zero-based ``start`` and ``end`` code point offsets
    (end exclusive), and a ``linked`` flag. A part is linked if a non-overlapping complementary part
    in the same scope lies within ``max_gap`` code points, excluding intervening candidates. Parts
    of different kinds may overlap. Null and empty texts have no findings. No id column is required.

    With ``whole_matches``, the span of a strong part covers the full regex match, such as
    ``token=`` before a value. Link distances are still measured between the parts themselves.
    """
    if not rules or max_gap < 0:
        raise ValueError("There must be a rule, and max_gap may not be negative")
    body = coalesce(as_text(text), lit(""))
    has_match = reduce(
        operator.or_, [rule.occurs_in(body) for rule in _get_prefilter_rules(rules)]
    )
    id_col = private_name("row")
    findings_col = private_name("found")
    # The generated ids depend on partitioning and row order, so materialize them before use.
    candidates = materialize(
        docs.where(has_match).withColumn(id_col, monotonically_increasing_id())
    )
    parts = _find_candidate_parts(
        candidates.select(col(id_col).alias("row"), body.alias("text")), rules
    )
    findings = _aggregate_findings(
        materialize(parts), rules, max_gap, whole_matches
    ).toDF(id_col, findings_col)
    empty_array = array().cast(_FINDINGS_TYPE)
    scanned = candidates.join(findings, id_col, "left").withColumn(
        "secrets", coalesce(findings_col, empty_array)
    )
    return scanned.drop(id_col, findings_col).union(
        docs.where(~has_match).withColumn("secrets", empty_array)
    )


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    replacement: str = REDACTED,
    rules: Sequence[PartRule] = RULES,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Run ``scan_secrets`` and replace the reported spans in the text with ``replacement``.

    Texts without findings, including nulls, are unchanged. The offsets in ``secrets`` refer to the
    original text.
    """
    scanned = scan_secrets(docs, text, rules, max_gap)
    return scanned.withColumn(
        text, replace_spans(as_text(text), col("secrets"), replacement)
    )


def _get_prefilter_rules(rules: Sequence[PartRule]) -> list[PartRule]:
    """Return the rules that can trigger a finding; the others only apply near a secret."""
    return [rule for rule in rules if rule.role == SECRET or rule.needs != (SECRET,)]


def _lookup_by_rule(values: Sequence) -> Column:
    """Look up the element of ``values`` at each row's ``rule`` index."""
    return array(*map(lit, values))[col("rule")]


def _extract_match_offsets(rule_index: int, rule: PartRule) -> Column:
    """Return each match's end offset from the previous match's end, its length and part length."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, 1).alias("part"),
    )
    match_offsets = transform(
        F.filter(segments, lambda segment: segment.match.isNotNull()),
        lambda segment, match_index: struct(
            lit(rule_index).alias("rule"),
            match_index.alias("nth"),
            (length(segment.gap) + length(segment.match)).alias("advance"),
            length(segment.match).alias("matched"),
            length(segment.part).alias("length"),
        ),
    )
    return when(rule.occurs_in(text), match_offsets).otherwise(array())


def _find_candidate_parts(texts: DataFrame, rules: Sequence[PartRule]) -> DataFrame:
    """Return one row per candidate: its scope, span and ``place`` (offset excluding candidates)."""
    all_rules = [*rules, _SCOPE_END]
    match_arrays = [
        _extract_match_offsets(index, rule) for index, rule in enumerate(all_rules)
    ]
    matches = texts.select("row", inline(concat(*match_arrays)))
    doc_window = Window.partitionBy("row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.sum("advance").over(doc_window.partitionBy("row", "rule").orderBy("nth"))
    is_scope_end = col("rule") == len(rules)
    meets_min_length = col("length") >= _lookup_by_rule(
        [rule.min_length for rule in all_rules]
    )
    ordered_window = doc_window.orderBy("start", "rule")
    prev_max_end = F.max("end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.repartition("row")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_scope_end).over(ordered_window))
        .where(meets_min_length & ~is_scope_end)
        .withColumn(
            "gap", greatest(col("start") - coalesce(prev_max_end, lit(0)), lit(0))
        )
        .withColumn("place", F.sum("gap").over(ordered_window))
        .select("row", "scope", "rule", "start", "end", "matched", "place")
    )


def _find_linked_parts(
    parts: DataFrame, rules: Sequence[PartRule], max_gap: int
) -> DataFrame:
    """Return the parts that have a nearby part with a mutually complementary role.

    The range join uses bins of about ``max_gap`` code points, and its right side is aggregated to
    one row per rule and ``place``, so the work per part is bounded regardless of scope size.
    """

    def get_bin(offset: int) -> Column:
        return floor((col("place") + offset) / (max_gap + 1))

    roles = sorted({rule.role for rule in rules})
    partner_roles = [
        list(rule.needs) or [role for role in roles if role != rule.role]
        for rule in rules
    ]
    role_cols = {
        "role": _lookup_by_rule([rule.role for rule in rules]),
        "wanted": _lookup_by_rule(partner_roles),
    }
    nearby_bins = explode(sequence(get_bin(-max_gap), get_bin(max_gap)))
    left_df = parts.withColumns(role_cols).withColumn("bin", nearby_bins)
    right_df = (
        parts.groupBy("row", "scope", "rule", "place")
        .agg(F.min("end").alias("first_end"), F.max("start").alias("last_start"))
        .withColumns({**role_cols, "bin": get_bin(0)})
    )
    join_conditions = [
        *[
            col(f"seeker.{key}") == col(f"partner.{key}")
            for key in ("row", "scope", "bin")
        ],
        array_contains("seeker.wanted", col("partner.role")),
        array_contains("partner.wanted", col("seeker.role")),
        F.abs(col("partner.place") - col("seeker.place")) <= max_gap,
        (col("first_end") <= col("start")) | (col("last_start") >= col("end")),
    ]
    linked = left_df.alias("seeker").join(
        right_df.alias("partner"), join_conditions, "left_semi"
    )
    return linked.select(*parts.columns)


def _aggregate_findings(
    parts: DataFrame, rules: Sequence[PartRule], max_gap: int, whole_matches: bool
) -> DataFrame:
    """Collect each text's strong parts and linked weak parts into one sorted array."""
    linked = _find_linked_parts(parts, rules, max_gap).withColumn("linked", lit(True))
    combined = parts.withColumn("linked", lit(False)).union(linked).repartition("row")
    flagged = combined.groupBy(*parts.columns).agg(F.max("linked").alias("linked"))
    is_strong = _lookup_by_rule([not rule.needs for rule in rules])
    reported = flagged.where(col("linked") | is_strong)
    if whole_matches:
        start = when(is_strong, col("end") - col("matched")).otherwise(col("start"))
        reported = reported.withColumn("start", start)
    finding = struct(
        _lookup_by_rule([rule.kind for rule in rules]).alias("kind"),
        _lookup_by_rule([rule.role for rule in rules]).alias("role"),
        "start",
        "end",
        "linked",
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "rule", finding.alias("finding")))
    )
    return reported.groupBy("row").agg(sorted_findings.finding)
