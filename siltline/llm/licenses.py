"""Sentence-based licence detection (German, Manabe and Inoue, 2010).

Sentences with legal keywords are normalised and matched against known sentence patterns. Ordered rules then map
the sequence of sentence identifiers to licences, so a licence with an added, removed or reordered clause does not
match the original. The whole scan is a single JVM projection with no shuffle.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from siltline.llm.license_rules import (
    EQUIVALENT_PHRASES,
    KEYWORDS,
    LEGAL_TERM,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_SENTENCE,
)

# A sentence ends at terminal punctuation (except after an abbreviation) or at a line with no words.
_SENTENCE_END = r"(?<=[.!?])(?<!\b(?i:v|ver|inc|ltd|co)\.)\s|\n[ \t\r#*/;-]*+\n"
# Whitespace, including line breaks and their surrounding comment markers.
_GAP = r"[\s#*]++(?:(?://|--|;)++\s*+)?"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan the full `text` of each document and add licence columns.

    - `license_sentences`: the legal sentence identifiers in order, with `Unknown` for unmatched sentences.
    - `licenses`: the distinct licences detected, in order of appearance.
    - `license_status`: `recognised`, `unrecognised` (legal text that matches no rule) or `none`.

    Non-legal, null and empty texts get empty arrays and the status `none`. Returns one row per input row.
    """
    sentences = transform(
        split("text", _SENTENCE_END),
        lambda sentence: regexp_replace(lower(sentence), _GAP, " "),
    )
    sentence_ids = flatten(
        transform(
            transform(F.filter(sentences, _has_legal_keyword), _normalise),
            _match_known_sentences,
        )
    )
    license_sentences = when(
        _may_contain_legal_text(col("text")),
        _discard_false_positives(sentence_ids, col("text")),
    ).otherwise(array())
    status = (
        when(size("licenses") > 0, "recognised").when(
            size("license_sentences") > 0, "unrecognised"
        )
    ).otherwise("none")
    annotated_df = docs.withColumn("license_sentences", license_sentences)
    return annotated_df.withColumn(
        "licenses", _apply_rules(col("license_sentences"))
    ).withColumn("license_status", status)


def _may_contain_legal_text(text: Column) -> Column:
    """Prefilter texts so most skip sentence splitting. Checks single words because a keyword may span lines."""
    words = sorted({max(keyword.split(), key=len) for keyword in KEYWORDS})
    return exists(
        array(lower(text)),
        lambda lower_text: reduce(or_, map(lower_text.contains, words)),
    )


def _discard_false_positives(sentence_ids: Column, text: Column) -> Column:
    """Return the sentence identifiers, or an empty array if they only come from non-legal uses of the keywords."""

    def has_legal_content(ids: Column) -> Column:
        return (size(ids) > 0) & (
            exists(ids, lambda sentence_id: sentence_id != UNKNOWN_SENTENCE)
            | text.rlike(LEGAL_TERM)
        )

    return flatten(F.filter(array(sentence_ids), has_legal_content))


def _has_legal_keyword(sentence: Column) -> Column:
    return reduce(or_, map(sentence.contains, KEYWORDS))


def _normalise(sentence: Column) -> Column:
    return reduce(
        lambda text, substitution: regexp_replace(text, *substitution),
        EQUIVALENT_PHRASES,
        sentence,
    )


def _match_known_sentences(sentence: Column) -> Column:
    """Return the identifiers of the patterns found in a normalised sentence. Headings and lists can match several."""
    positions = array(
        *(
            regexp_instr(sentence, lit(pattern))
            for pattern in SENTENCE_PATTERNS.values()
        )
    )
    candidates = zip_with(
        positions,
        lit(list(SENTENCE_PATTERNS)),
        lambda pos, name: struct(pos.alias("at"), name.alias("name")),
    )
    sentence_ids = sort_array(
        F.filter(candidates, lambda candidate: candidate["at"] > 0)
    )["name"]
    return split(
        regexp_replace(array_join(sentence_ids, " "), "^$", UNKNOWN_SENTENCE), " "
    )


def _apply_rules(sentence_ids: Column) -> Column:
    """Extract licences by applying each rule in order to `<first><second>...`, replacing matches with `[licence]`."""
    patterns = [
        f"(?:<{PREAMBLE}>)?" + "".join(re.escape(f"<{name}>") for name in names)
        for _, names in RULES
    ]
    replacements = [f"[{licence}]" for licence, _ in RULES]
    rules = arrays_zip(
        lit(patterns).alias("pattern"), lit(replacements).alias("result")
    )
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    rewritten = aggregate(
        rules,
        sequence,
        lambda text, rule: regexp_replace(text, rule["pattern"], rule["result"]),
    )
    licences = array_distinct(regexp_extract_all(rewritten, lit(r"\[([^\]]+)\]"), 1))
    return when(size(sentence_ids) > 0, licences).otherwise(array())
