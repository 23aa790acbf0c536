"""Secret detection and redaction using only built-in Spark functions, with no shuffle.

Regex rules match well-known credential formats. In addition, every long run of one character class is a candidate,
and is reported if its Shannon entropy over any sliding window reaches the threshold for that class.
"""

from collections.abc import Callable, Sequence
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    exists,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillroll.llm.arrays import split_around_spans, let, merge_spans, prefix_sums


class Rule(NamedTuple):
    """Regex rule that reports a full match of ``pattern`` if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


class CharacterClass(NamedTuple):
    """Entropy rule that reports a run of ``characters`` if any ``window`` has at least ``min_bits`` per character.

    Runs containing a match of ``unless`` are excluded. A ``fallback`` class skips runs already covered by a span
    from an earlier rule or class with the same start offset.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    fallback: bool = False
    unless: str | None = None


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}", 16),
)

# Short-window entropy cannot separate keys from names, paths or versions, so exclude single-case and word-like strings.
_ONE_CASE_OR_WORDS = (
    r"^([^A-Z]++|[^a-z]++|([A-Z]*+[a-z]{3,}+|[A-Z]{2,}+|[0-9/_-]++){1,12})$"
)

#: Each threshold is about two standard deviations below the entropy of a random window of its class.
#: The single-case thresholds are tuned for base32, the smallest alphabet they need to cover.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 4.0),
    CharacterClass("entropy_upper", "A-Z0-9", 16, 3.2, fallback=True),
    CharacterClass("entropy_lower", "a-z0-9", 16, 3.2, fallback=True),
    CharacterClass(
        "entropy_mixed",
        "A-Za-z0-9+/_-",
        16,
        3.45,
        fallback=True,
        unless=_ONE_CASE_OR_WORDS,
    ),
)

#: Patterns for known high-entropy false positives.
ALLOW_LIST = (
    r"^[0-9]+$",  # a plain number
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # a UUID
    r"^([A-Za-z]?[a-z/_-]+|[A-Z/_-]+)$",  # a long word, slug, path or constant name
    r"^[a-z]*([A-Z][a-z]{2,}){2,12}$",  # a camelCase identifier
    r"^sha(256|384|512)-",  # a subresource integrity hash
    r"(?i)example|placeholder|changeme|abcdefghij|0123456789",  # a placeholder or sequential characters
)

_SEGMENT_LENGTH = 1024
_SPANS_TYPE = "array<struct<start:int,priority:int,end:int,kind:string>>"


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``: ``kind``, ``start`` and exclusive ``end``, in code points.

    Matches are leftmost and do not overlap within a kind; different kinds may overlap. Spans are sorted by
    start, with ties broken by the order of ``rules`` and then ``classes``. ``allow_list`` suppresses entropy
    candidates that contain a match of any of its patterns; rule matches are always reported.

    Null and empty texts have no spans, and long texts are scanned in full. The output has one row per input row,
    including duplicates and rows with a null id. Empty input returns an empty result.
    """
    return documents.select(
        "doc_id", _find_secret_spans(rules, classes, allow_list).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    tag: str = "<SECRET>",
) -> DataFrame:
    """Replace each ``find_secrets`` span in ``text`` with ``tag``, merging overlapping or adjacent spans.

    All rows and other columns are preserved. Texts without secrets, including null and empty ones, are unchanged.
    """
    text = col("text")

    def redact_spans(spans: Column) -> Column:
        clean_segments = let(
            merge_spans(spans),
            lambda merged: split_around_spans(split(text, ""), merged),
        )
        redacted = array_join(
            transform(clean_segments, lambda chars: array_join(chars, "")), tag
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return documents.withColumn(
        "text", let(_find_secret_spans(rules, classes, allow_list), redact_spans)
    )


def peak_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy over a sliding window, in bits per character.

    ``candidate`` must have at least ``window`` characters. The entropy is log2(window) - load / window, where load
    is the sum of c * log2(c) over the character counts. Each step updates load incrementally for the character
    leaving the window and the one entering it.
    """
    terms = [count * log2(max(count, 1)) for count in range(window + 1)]
    term_deltas = lit(
        [0.0, *(higher - lower for lower, higher in zip(terms, terms[1:]))]
    )

    def compute_min_load(symbols: Column) -> Column:
        def slide_window(state: Column, step: Column) -> Column:
            leaving_count = coalesce(get(state.counts, step.leaving), lit(0))
            entering_count = state.counts[step.entering] + (
                step.entering != step.leaving
            ).cast("int")
            load = state.load - term_deltas[leaving_count] + term_deltas[entering_count]

            def update_count(count: Column, symbol: Column) -> Column:
                return (
                    count
                    + (symbol == step.entering).cast("int")
                    - (symbol == step.leaving).cast("int")
                )

            return _make_state(
                transform(state.counts, update_count),
                load,
                when(step.full, least(state.lowest, load)),
            )

        steps = transform(
            symbols,
            lambda symbol, index: struct(
                symbol.alias("entering"),
                coalesce(get(symbols, index - window), lit(-1)).alias("leaving"),
                (index >= window - 1).alias("full"),
            ),
        )
        initial_state = _make_state(
            array_repeat(lit(0), array_max(symbols) + 1),
            lit(0.0),
            lit(None).cast("double"),
        )
        return aggregate(steps, initial_state, slide_window, lambda state: state.lowest)

    chars = split(candidate, "")
    symbol_ids = let(
        array_join(array_distinct(chars), ""),
        lambda alphabet: transform(chars, lambda char: instr(alphabet, char) - 1),
    )
    return F.round(log2(window) - let(symbol_ids, compute_min_load) / window, 9)


def _find_secret_spans(
    rules: Sequence[Rule], classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    text = coalesce("text", lit(""))
    detectors = [(rule.kind, rule.pattern, _min_length_filter(rule)) for rule in rules]
    detectors += [
        (
            spec.kind,
            f"[{spec.characters}]{{{spec.window},}}",
            _high_entropy_filter(spec, allow_list),
        )
        for spec in classes
    ]
    spans_by_detector = array(
        *(
            _find_match_spans(text, priority, *detector)
            for priority, detector in enumerate(detectors)
        )
    )
    fallback_priorities = [
        len(rules) + index for index, spec in enumerate(classes) if spec.fallback
    ]

    def drop_redundant_fallbacks(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            preceding = F.slice(
                spans,
                greatest(index - len(detectors), lit(0)) + 1,
                least(index, lit(len(detectors))),
            )
            is_covered = exists(
                preceding,
                lambda other: (other.start == span.start) & (other.end >= span.end),
            )
            return ~(span.priority.isin(fallback_priorities) & is_covered)

        return F.filter(spans, should_keep)

    return transform(
        let(
            sort_array(flatten(spans_by_detector.cast(f"array<{_SPANS_TYPE}>"))),
            drop_redundant_fallbacks,
        ),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _make_state(counts: Column, load: Column, min_load: Column) -> Column:
    return struct(counts.alias("counts"), load.alias("load"), min_load.alias("lowest"))


def _min_length_filter(rule: Rule) -> Callable[[Column], Column]:
    return (
        lambda match: length(regexp_extract(match, rule.pattern, rule.group))
        >= rule.min_length
    )


def _high_entropy_filter(
    char_class: CharacterClass, allow_list: Sequence[str]
) -> Callable[[Column], Column]:
    """Build an entropy predicate that scans in overlapping segments to bound memory on very long candidates."""
    segment_pattern = f"(?s)(?=(.{{{char_class.window},{_SEGMENT_LENGTH + char_class.window - 1}}})).{{1,{_SEGMENT_LENGTH}}}"
    allow_patterns = (
        [*allow_list, char_class.unless] if char_class.unless else allow_list
    )

    def reaches_threshold(segment: Column) -> Column:
        upper_bound = F.log2(size(array_distinct(split(segment, ""))))
        return (upper_bound >= char_class.min_bits) & (
            peak_entropy(segment, char_class.window) >= char_class.min_bits
        )

    def is_secret(match: Column) -> Column:
        is_allowed = (
            match.rlike("|".join(f"(?:{pattern})" for pattern in allow_patterns))
            if allow_patterns
            else lit(False)
        )
        return ~is_allowed & exists(
            regexp_extract_all(match, lit(segment_pattern), 1), reaches_threshold
        )

    return is_secret


def _find_match_spans(
    text: Column,
    priority: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return spans for the matches of ``pattern`` that satisfy ``predicate``.

    Spark does not return match offsets, so they are computed as prefix sums of the gap and match lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        return when(
            predicate(match), struct(end - length(match), lit(priority), end, lit(kind))
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = array_compact(zip_with(matches, ends, build_span))
        return when(size(matches) > 0, spans.cast(_SPANS_TYPE)).otherwise(
            array().cast(_SPANS_TYPE)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
