"""Column expressions for parsing and recoding VCF genotypes.

Genotypes are split on ``/`` or ``|``. A field of 1 to 18 digits is an allele index, where 0 is the
reference allele; any other field is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from svframes.functions.text import (
    to_column,
    null_as_false,
    to_string_or_default,
    parse_unsigned_int,
)

HOM_REF = "0/0"
HET = "0/1"
HOM_ALT = "1/1"
NO_CALL = "./."

_ALLELE_INDEX_PATTERN = r"(?<![^/|])[0-9]{1,18}(?![^/|])"
_ALT_INDEX_PATTERN = r"(?=0*[1-9])" + _ALLELE_INDEX_PATTERN
_DIPLOID_PATTERN = r"\A[0-9]{1,18}[/|][0-9]{1,18}\z"
_FULLY_CALLED_PATTERN = r"\A[0-9]{1,18}(?:[/|][0-9]{1,18})*+\z"


def _map_common_genotypes(gt: Column, hom_ref, het, hom_alt, no_call) -> Column:
    """Map the four genotypes that make up nearly all calls directly, as a fast path that avoids regex matching."""
    homozygous = F.when(gt == HOM_REF, hom_ref).when(gt == HOM_ALT, hom_alt)
    return homozygous.when(gt == NO_CALL, no_call).when(gt == HET, het)


def _parse_allele_indexes(gt: Column | str) -> Column:
    """Extract the allele indexes in order, skipping missing alleles."""
    return F.regexp_extract_all(gt, F.lit(_ALLELE_INDEX_PATTERN), 0).cast(
        "array<bigint>"
    )


def highest_index(gt: Column | str) -> Column:
    """Return the maximum allele index, or null if no allele is called."""
    return _map_common_genotypes(to_column(gt), 0, 1, 1, None).otherwise(
        F.array_max(_parse_allele_indexes(gt))
    )


def called_alleles(gt: Column | str) -> Column:
    """Count the called (non-missing) alleles."""
    return _map_common_genotypes(to_column(gt), 2, 2, 2, 0).otherwise(
        F.regexp_count(gt, F.lit(_ALLELE_INDEX_PATTERN))
    )


def alt_alleles(gt: Column | str) -> Column:
    """Count the alternate alleles (index above 0)."""
    return _map_common_genotypes(to_column(gt), 0, 1, 2, 0).otherwise(
        F.regexp_count(gt, F.lit(_ALT_INDEX_PATTERN))
    )


def is_carrier(gt: Column | str) -> Column:
    """Check whether the genotype has an alternate allele; false for null."""
    return _map_common_genotypes(to_column(gt), False, True, True, False).otherwise(
        null_as_false(to_column(gt).rlike(_ALT_INDEX_PATTERN))
    )


def dosage(gt: Column | str) -> Column:
    """Return the alternate allele count of a fully called diploid genotype, otherwise null."""
    gt = to_column(gt)
    return _map_common_genotypes(gt, 0, 1, 2, None).when(
        gt.rlike(_DIPLOID_PATTERN), F.regexp_count(gt, F.lit(_ALT_INDEX_PATTERN))
    )


def unphased(gt: Column | str) -> Column:
    """Normalize a fully called diploid genotype to ``low/high``; return null for any other genotype."""
    gt = to_column(gt)
    sorted_gt = F.array_join(
        F.sort_array(_parse_allele_indexes(gt)).cast("array<string>"), "/"
    )
    return _map_common_genotypes(gt, HOM_REF, HET, HOM_ALT, None).when(
        gt.rlike(_DIPLOID_PATTERN), sorted_gt
    )


def zygosity(gt: Column | str) -> Column:
    """Classify a genotype as hom_ref, het, hom_alt, haploid or missing."""
    gt = to_column(gt)
    indexes = _parse_allele_indexes(gt)
    max_index = F.array_max(indexes)
    diploid = (
        F.when(max_index == 0, "hom_ref")
        .when(F.array_min(indexes) == max_index, "hom_alt")
        .otherwise("het")
    )
    return (
        _map_common_genotypes(gt, "hom_ref", "het", "hom_alt", "missing")
        .when(gt.rlike(_DIPLOID_PATTERN), diploid)
        .when(parse_unsigned_int(gt).isNotNull(), "haploid")
        .otherwise("missing")
    )


def missing_as_ref(gt: Column | str) -> Column:
    """Replace partially or fully missing genotypes with ``0/0``."""
    gt = to_column(gt)
    return F.when((gt != NO_CALL) & gt.rlike(_FULLY_CALLED_PATTERN), gt).otherwise(
        HOM_REF
    )


def no_call_as_ref(gt: Column | str) -> Column:
    """Replace exact ``./.`` matches with ``0/0``."""
    return F.when(to_column(gt) == NO_CALL, HOM_REF).otherwise(to_column(gt))


def remap_allele_indexes(gt: Column, new_indexes: Column) -> Column:
    """Replace alternate allele index k with the k-th new index; unmapped indexes become ``.``."""
    separators = F.regexp_replace(gt, "[^/|]", "")

    def remap_allele(allele: Column, position: Column) -> Column:
        index = parse_unsigned_int(allele)
        new_index = F.when(index == 0, 0).otherwise(
            F.get(new_indexes, (index - 1).try_cast("int"))
        )
        return F.concat(
            to_string_or_default(new_index, "."),
            separators.substr(position + 1, F.lit(1)),
        )

    is_unchanged = gt.isin(HOM_REF, HET, HOM_ALT) & (F.get(new_indexes, 0) == 1)
    return F.when(is_unchanged, gt).otherwise(
        F.array_join(F.transform(F.split(gt, "[/|]", -1), remap_allele), "")
    )


def loose_code(gt: Column | str, alt_no: Column) -> Column:
    """Encode ``0/0`` as -1, ``0/1`` as 0, and any other genotype containing ``alt_no`` as a substring as 1."""
    gt = to_column(gt)
    return (
        F.when(gt == HOM_REF, -1)
        .when(gt == HET, 0)
        .when(gt.contains(alt_no.cast("string")), 1)
    )


def strict_code(gt: Column | str, alt_no: Column) -> Column:
    """Encode ``0/0`` as -1, and a genotype ending in ``/<alt_no>`` as 0 if it contains ``0/``, otherwise 1."""
    gt = to_column(gt)
    ends_in_allele = gt.endswith(F.concat(F.lit("/"), alt_no.cast("string")))
    return F.when(gt == HOM_REF, -1).when(
        ends_in_allele, F.when(gt.contains("0/"), 0).otherwise(1)
    )
