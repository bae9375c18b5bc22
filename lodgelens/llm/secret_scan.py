"""Finding credentials by known patterns and by Shannon entropy, with built-in functions only.

A window slides over every long run of key-like characters. Each step updates two character counts
and the entropy that follows from them, so a key is found even inside a long, monotonous string.
All of it is one expression per row: no shuffle, and no Python on the executors.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lodgelens.llm.corpus import sanitize_text
from lodgelens.llm.expressions import evaluate_once

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "entropy")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"


class CharacterClass(NamedTuple):
    """Strings that fit ``pattern`` count as random from so many ``bits`` a character."""

    pattern: str
    alphabet: str
    bits: float


ENTROPY_WINDOW_SIZE = 20
# The first class that fits applies. The limits lie a little under what random windows average.
CHARACTER_CLASSES = (
    CharacterClass("^[0-9A-Fa-f]+$", string.hexdigits, 3.0),
    CharacterClass(
        "^(?:[0-9a-z]+|[0-9A-Z]+)$", string.digits + string.ascii_letters, 3.5
    ),
    CharacterClass("", string.digits + string.ascii_letters + "+/_-", 3.75),
)
ALLOW_LIST = (
    # Numbers, and words as they are joined in compounds, identifiers and paths.
    r"^(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]+(?![a-z])|[a-z](?![A-Za-z]))*+[0-9]*+(?:[+/_-]++|$))++$",
    # UUIDs, and checksums that name their algorithm.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^(?:md5|sha1|sha256|sha384|sha512)-",
    # Placeholders and alphabets.
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|0123456789",
)


def secret_spans(
    text: Column | str = "text",
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window: int = ENTROPY_WINDOW_SIZE,
) -> Column:
    """The secrets in a whole text, as (``kind``, ``start``, ``end``) by start and then by kind.

    Positions count code points, ends excluded; spans of different kinds may overlap.

    - ``assign``: a name such as "password" with the 12 or more characters assigned to it.
    - ``access``: an access key id. ``hex``: 16 or more lower-case hexadecimal digits.
    - ``entropy``: a run of key characters in which some ``window`` reaches the entropy limit of
      the run's class, unless a pattern of ``allow_list`` is found in the run.

    The allow list never suppresses the first three kinds. A null text has no span.
    """
    text = sanitize_text(text)

    def is_long_assignment(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def is_random(match: Column) -> Column:
        verdict = when(lit(False), False)
        for pattern in allow_list:
            verdict = verdict.when(match.value.rlike(pattern), False)
        for pattern, alphabet, bits in classes:
            reaches_limit = max_window_entropy(match.value, alphabet, window) >= bits
            verdict = verdict.when(match.value.rlike(pattern), reaches_limit)
        return verdict

    found = (
        F.filter(_find_matches(text, _ASSIGNMENT_PATTERN), is_long_assignment),
        _find_matches(text, _ACCESS_KEY_PATTERN),
        _find_matches(text, _HEX_PATTERN),
        F.filter(
            _find_matches(
                text,
                f"(?<!{_KEY_CHARACTER_PATTERN}){_KEY_CHARACTER_PATTERN}{{{window},}}",
            ),
            is_random,
        ),
    )
    ordered = sort_array(
        concat(*(_to_sortable_spans(matches, n) for n, matches in enumerate(found)))
    )
    return transform(
        ordered,
        lambda span: struct(
            lit(list(SECRET_KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """The highest entropy, in bits a character, of ``window`` characters in a row of ``value``.

    With counts c in a window of w characters, the entropy is log2(w) - sum(c * log2(c)) / w. That
    sum is kept up to date as one character leaves and one enters. Null if ``value`` is shorter.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    # What the sum gains when a count goes from n to n + 1.
    gain = lit([higher - lower for lower, higher in zip(terms, terms[1:])])

    def state(counts: Column, total: Column, least: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def slide(before: Column, step: Column) -> Column:
        is_full = step.leaving >= 0
        lost = when(is_full, gain[before.counts[step.leaving] - 1]).otherwise(0.0)
        staying = before.counts[step.entering] - (step.entering == step.leaving).cast(
            "int"
        )
        counts = transform(
            before.counts,
            lambda n, at: n
            + (at == step.entering).cast("int")
            - (at == step.leaving).cast("int"),
        )
        least = when(is_full, F.least(before.least, before.total))
        return state(counts, before.total - lost + gain[staying], least)

    def steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, at: struct(
                symbol.alias("entering"),
                when(at >= window, symbols[at - window]).otherwise(-1).alias("leaving"),
            ),
        )

    symbols = transform(split(value, ""), lambda c: position(c, lit(alphabet)) - 1)
    empty = state(
        array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
    )
    least = aggregate(
        evaluate_once(symbols, steps), empty, slide, lambda s: F.least(s.least, s.total)
    )
    return when(length(value) >= window, F.round(math.log2(window) - least / window, 9))


def _find_matches(text: Column, pattern: str) -> Column:
    """Each leftmost match with its ``end``: the summed lengths of the matches and gaps up to it."""

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        located = zip_with(
            values,
            _prefix_sums(strides, size(values)),
            lambda value, end: struct(
                value.alias("value"), end.cast("long").alias("end")
            ),
        )
        return when(size(values) > 0, located).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate)


def _prefix_sums(numbers: Column, count: Column) -> Column:
    """Prefix sums in log2(count) sweeps; appending to an array would take quadratic time."""
    sweeps = sequence(lit(0), log2(count).cast("int"))
    return aggregate(
        transform(sweeps, lambda sweep: F.pow(2, sweep).cast("int")),
        numbers,
        lambda sums, reach: transform(
            sums, lambda own, at: own + when(at >= reach, sums[at - reach]).otherwise(0)
        ),
    )


def _to_sortable_spans(matches: Column, kind: int) -> Column:
    return transform(
        matches,
        lambda match: struct(
            (match.end - length(match.value)).alias("start"),
            lit(kind).alias("kind"),
            match.end.alias("end"),
        ),
    )
