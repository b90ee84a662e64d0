"""Detect license notices by sentence matching (German, Manabe and Inoue 2010).

Each normalized sentence is mapped to the ids of the known license sentences it contains, and the
resulting id sequence is matched against ordered rules. This ignores incidental mentions of a
license and distinguishes license variants by their clauses. Everything here is a DataFrame
expression: no Python runs on the executors, and nothing is shuffled.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.llm.corpus import text_or_empty
from probeloom.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    NEGATION_PATTERN,
    RESERVED,
    RULES,
    SENTENCE_PATTERNS,
)

# Split sentences on a period (except in "v. 2") or a blank line. A single line break is not a
# boundary, since notices are usually line-wrapped.
_SENTENCE_END = r"""[.\n](?:(?<=\.)(?<!\bv\.)["')\]]?\s|(?<=\n)[ \t\r#*/;-]*\n)"""

_UNKNOWN = "?"

# List numbers and abbreviations in names produce a few unknown sentences between known ones.
_MAX_GAP = 3


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return (doc_id, sentence_ids, licenses, license, category) for every row.

    `sentence_ids` lists all known sentences in the text in order, and `licenses` lists the distinct
    licenses they match. `license` is the most restrictive of those, with ties broken by name, and
    `category` is its category. "All rights reserved" is selected only if no license is granted.

    Texts without a notice, including null and empty texts, get empty arrays and nulls. Null and
    duplicate ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    ranks = {
        rule.license: (*CATEGORIES, RESERVED).index(rule.category) for rule in RULES
    }
    strictest_first = F.lit(sorted(ranks, key=lambda name: (ranks[name], name)))
    categories = {rule.license: rule.category for rule in RULES}
    category_map = F.map_from_arrays(
        F.lit(list(categories)), F.lit(list(categories.values()))
    )
    return (
        docs.select("doc_id", F.lower(text_or_empty()).alias("text"))
        .select("doc_id", _sentence_id_sequence(F.col("text")).alias("sequence"))
        .select(
            "doc_id",
            F.array_remove("sequence", _UNKNOWN).alias("sentence_ids"),
            _apply_rules(F.col("sequence")).alias("licenses"),
        )
        .withColumn("license", F.get(F.array_intersect(strictest_first, "licenses"), 0))
        .withColumn("category", category_map[F.col("license")])
    )


def _has_license_keyword(text: Column) -> Column:
    return reduce(
        operator.or_, (text.contains(keyword) for keyword in LICENSE_KEYWORDS)
    )


def _normalise(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the ids of the patterns found in a normalized sentence, ordered by position.

    Several patterns can match, since lines without a period are treated as one sentence.
    """

    def locate_pattern(sentence_id: str, pattern: str) -> Column:
        position = F.regexp_instr(sentence, F.lit(rf"\b{pattern}\b"))
        return F.struct(position.alias("at"), F.lit(sentence_id).alias("id"))

    positions = F.array(
        *(
            locate_pattern(sentence_id, pattern)
            for sentence_id, pattern in SENTENCE_PATTERNS.items()
        )
    )
    matches = F.sort_array(F.filter(positions, lambda position: position["at"] > 0))
    return F.when(~sentence.rlike(NEGATION_PATTERN), matches["id"])


def _sentence_id_sequence(text: Column) -> Column:
    """Return the sentence ids of a lowercase text, with a placeholder for each unknown sentence."""
    sentences = F.split(text, _SENTENCE_END)
    normalized = F.transform(
        sentences, lambda raw: F.when(_has_license_keyword(raw), _normalise(raw))
    )
    ids_per_sentence = F.transform(
        F.transform(normalized, _match_sentence_ids),
        lambda ids: F.when(F.array_size(ids) > 0, ids).otherwise(F.lit([_UNKNOWN])),
    )
    return F.when(_has_license_keyword(text), F.flatten(ids_per_sentence)).otherwise(
        F.array()
    )


def _apply_rules(sequence: Column) -> Column:
    """Apply the rules in order, consuming matched sentences, and return the distinct licenses."""
    gap = f"(?: {re.escape(_UNKNOWN)}){{0,{_MAX_GAP}}} "
    rewritten = F.array_join(sequence, " ")
    for rule in RULES:
        pattern = gap.join(map(re.escape, rule.sentences))
        rewritten = F.regexp_replace(
            rewritten, rf"(?<!\S){pattern}(?!\S)", f"<{rule.license}>"
        )
    licenses = F.array_distinct(F.regexp_extract_all(rewritten, F.lit("<([^>]+)>")))
    return F.when(
        F.exists(sequence, lambda sentence_id: sentence_id != _UNKNOWN), licenses
    ).otherwise(F.array())
