"""Sanitising personal data and the terms that would give it away, with built-in functions only.

Patterns find the protected entities. Masking them is not enough if the words around them occur hardly anywhere else.
Following Sánchez and Batet ("C-sanitized", 2016), a term t discloses the share PMI(c, t) / IC(c) of an entity c, where
the pointwise mutual information and the information content come from document counts over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svframes.llm.columns import (
    with_columns_evaluated_once,
    let,
    alias_input_columns,
    clean_text,
)
from svframes.llm.spans import (
    Rule,
    running_max_end,
    find_spans,
    locate_matches,
    replace_spans,
    span,
)
from svframes.operators.joins import LookupTable, salted_join
from svframes.workspace import lookup_table, materialize

MAX_DISCLOSURE = 0.9
STEM_LENGTH = 3
GENERALISED, REMOVED = "generalised", "removed"

_TERM_CHARS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = f"[{_TERM_CHARS}]++"
_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    """14 to 19 digits that pass the Luhn check."""
    from_right = F.split(F.reverse(_extract_digits(match)), "").cast("array<int>")
    terms = F.transform(from_right, lambda digit, at: digit * (1 + at % 2))
    checksum = F.aggregate(
        terms,
        F.lit(0),
        lambda total, term: total + F.when(term > 9, term - 9).otherwise(term),
    )
    return F.when(
        F.length(_extract_digits(match)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


# Possessive repeats and look-behinds change no match. They keep long runs of letters or digits from taking
# quadratic time or overflowing the regular-expression stack.
RULES = (
    Rule(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
    ),
)

# Something that each kind's matches must contain and that is quicker to look for.
_RULE_PREFILTERS = {
    "email": lambda text: text.contains("@"),
    "ip": lambda text: text.rlike(r"\.[0-9]++\.[0-9]++\.[0-9]"),
    "card": lambda text: text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}"),
    "phone": lambda text: text.contains("+"),
}


def sanitise(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_disclosure: float = MAX_DISCLOSURE,
) -> DataFrame:
    """Every row as a struct ``doc``, its ``sanitised`` text, and the ``spans`` of the original text that changed.

    A match of a rule becomes its kind, as in ``[EMAIL]``. A term occurs with an entity if they share a document, at
    any distance. If it discloses at least ``max_disclosure`` of that entity, it is generalised to its stem, as in
    ``Zim*``, throughout the document. If it has no shorter stem, or the stem discloses as much, it is ``[REMOVED]``.

    A document without entities is unchanged and has no spans; a null text stays null. An entity that is in every
    document carries no information, so no term discloses it. Repeated rows each count and each stay, ids are not read,
    other columns travel in ``doc`` whatever their names, and no documents give no rows. Texts are read whole.
    """
    texts, columns = alias_input_columns(docs)
    text = F.col("text")
    doc = F.struct(columns).alias("doc")
    may_match = [
        _RULE_PREFILTERS[rule.kind](text) if rule in RULES else F.lit(True)
        for rule in rules
    ]
    scanned = with_columns_evaluated_once(
        texts, spans=find_spans(text, rules, may_match)
    )
    clean = scanned.filter(F.size("spans") == 0).select(
        doc, doc["text"].alias("sanitised"), "spans"
    )

    # Only documents with an entity are stored and joined.
    flagged = materialize(
        scanned.filter(F.size("spans") > 0).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    n_docs = docs.count()
    candidates = materialize(
        _find_disclosure_candidates(flagged, docs, n_docs, max_disclosure)
    )
    together = candidates.groupBy("entity", "form", "with_entity", "with_form").count()
    revealing = together.filter(
        _disclosure_score(F.col("count"), n_docs) >= max_disclosure
    ).select("entity", "form")
    added = _find_term_spans(
        flagged, _decide_term_redactions(candidates, revealing), order=len(rules)
    )

    merged = F.sort_array(F.concat("spans", F.coalesce("added", F.array())))
    outside_entities = let(merged, lambda spans: _drop_covered_terms(spans, len(rules)))
    final = with_columns_evaluated_once(
        flagged.join(added, "row", "left"), final=outside_entities
    )
    rewritten = final.select(
        doc, replace_spans(text, F.col("final"), _replacement_text), "final"
    )
    return clean.union(rewritten)


def _stem(term: Column) -> Column:
    """The more general form that a term shares with all that begin alike; null if the term is too short."""
    return F.when(
        F.length(term) > STEM_LENGTH,
        F.concat(F.substring(term, 1, STEM_LENGTH), F.lit("*")),
    )


def _extract_terms_and_stems(text: Column) -> Column:
    """The distinct terms of a text, in lower case, and their stems."""
    terms = F.transform(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)),
        lambda term: F.lower(term),
    )
    return let(
        terms,
        lambda own: F.array_union(
            own, F.transform(own, lambda term: F.coalesce(_stem(term), term))
        ),
    )


def _count_entity_documents(flagged: DataFrame) -> DataFrame:
    """Each ``row`` and ``entity`` in it, and the number of documents ``with_entity``.

    Entities that are in just the same documents get the same score from every term, so they go by one hash of those
    documents. A list of thousands of addresses is then paired with its terms once, not once per address.
    """

    def identity(found: Column) -> Column:
        kind, value = found["kind"], found["value"]
        return F.xxhash64(
            kind,
            F.when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
                F.lower(value)
            ),
        )

    mentions = flagged.select(
        "row",
        F.explode(F.array_distinct(F.transform("spans", identity))).alias("identity"),
    )
    entities = mentions.groupBy("identity").agg(
        F.bit_xor(F.xxhash64("row")).alias("entity"), F.count("*").alias("with_entity")
    )
    return (
        LookupTable(entities)
        .join_to(mentions, ["identity"])
        .drop("identity")
        .distinct()
    )


def _disclosure_score(with_both: Column, n_docs: int) -> Column:
    """The share of an entity's information that a form discloses if ``with_both`` documents have the two."""
    information = F.log(float(n_docs) / F.col("with_entity"))
    return F.try_divide(
        information + F.log(with_both / F.col("with_form")), information
    )


def _find_disclosure_candidates(
    flagged: DataFrame, docs: DataFrame, n_docs: int, max_disclosure: float
) -> DataFrame:
    """Each ``row`` with every ``entity`` and ``form`` in it whose document counts allow ``max_disclosure``.

    A form is left out only if it is so common that it would fall short even in all of the entity's documents.
    """
    with_form = (
        docs.select(F.explode(_extract_terms_and_stems(clean_text())).alias("form"))
        .groupBy("form")
        .count()
    )
    forms = flagged.select(
        "row", F.explode(_extract_terms_and_stems(F.col("text"))).alias("form")
    )
    counted = salted_join(forms, with_form.toDF("form", "with_form"), ["form"])
    at_most = _disclosure_score(F.col("with_entity"), n_docs)
    return counted.join(lookup_table(_count_entity_documents(flagged)), "row").filter(
        at_most >= max_disclosure
    )


def _decide_term_redactions(candidates: DataFrame, revealing: DataFrame) -> DataFrame:
    """Each ``row`` and revealing ``term``, and whether it ``must_go`` because its stem is no safer."""
    form = F.col("form")
    is_stem = form.endswith("*")
    return (
        LookupTable(revealing)
        .join_to(candidates.select("row", "entity", "form"), ["entity", "form"])
        .withColumn(
            "stem_reveals",
            F.bool_or(is_stem).over(Window.partitionBy("row", "entity", _stem(form))),
        )
        .filter(~is_stem)
        .groupBy("row", form.alias("term"))
        .agg(F.bool_or(_stem(form).isNull() | F.col("stem_reveals")).alias("must_go"))
    )


def _find_term_spans(flagged: DataFrame, verdicts: DataFrame, order: int) -> DataFrame:
    """For each ``row`` with revealing terms, the spans of all their occurrences, as ``added``."""
    occurrences = flagged.select(
        "row", F.inline(locate_matches(F.col("text"), _TERM_PATTERN))
    ).withColumn("term", F.lower("value"))
    kind = F.when(F.col("must_go"), REMOVED).otherwise(GENERALISED)
    added = F.collect_list(
        span(F.col("start"), F.col("end"), order, kind, F.col("value"))
    )
    return (
        occurrences.join(lookup_table(verdicts), ["row", "term"])
        .groupBy("row")
        .agg(added.alias("added"))
    )


def _drop_covered_terms(spans: Column, n_rules: int) -> Column:
    """The spans without the terms that are part of an entity."""
    return let(
        running_max_end(spans),
        lambda covered: F.filter(
            spans,
            lambda found, at: (found["order"] < n_rules) | (found["end"] > covered[at]),
        ),
    )


def _replacement_text(found: Column) -> Column:
    label = F.concat(F.lit("["), F.upper(found["kind"]), F.lit("]"))
    return F.when(found["kind"] == GENERALISED, _stem(found["value"])).otherwise(label)
