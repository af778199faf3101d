"""Compare column expressions with plain Python reference results."""

import re

from pyspark.sql import functions as F

from svframes.functions import calls, genotypes, markers, text
from tests.awkward import GENOTYPES


def evaluate(spark, schema: str, rows: list[tuple], *expressions) -> list[tuple]:
    return [
        tuple(row)
        for row in spark.createDataFrame(rows, schema).select(*expressions).collect()
    ]


def describe_genotype(gt: str) -> tuple:
    alleles = [
        int(token) if re.fullmatch("[0-9]{1,18}", token) else None
        for token in re.split("[/|]", gt)
    ]
    called = [index for index in alleles if index is not None]
    n_alt = sum(index > 0 for index in called)
    is_diploid = len(alleles) == len(called) == 2
    if is_diploid:
        zygosity = (
            "het" if called[0] != called[1] else "hom_alt" if n_alt else "hom_ref"
        )
    else:
        zygosity = "haploid" if len(alleles) == len(called) == 1 else "missing"
    unphased = "{}/{}".format(*sorted(called)) if is_diploid else None
    filled_gt = gt if alleles == called else "0/0"
    dosage = n_alt if is_diploid else None
    return (
        len(called),
        n_alt,
        n_alt > 0,
        dosage,
        zygosity,
        unphased,
        filled_gt,
        max(called, default=None),
    )


def test_genotype_functions(spark):
    functions = [
        *(
            genotypes.called_alleles,
            genotypes.alt_alleles,
            genotypes.is_carrier,
            genotypes.dosage,
        ),
        *(
            genotypes.zygosity,
            genotypes.unphased,
            genotypes.missing_as_ref,
            genotypes.highest_index,
        ),
    ]
    gt_values = sorted({*GENOTYPES, "1/1\n", "/", "0//1", "|1"})
    actual = evaluate(
        spark,
        "gt string",
        [(gt,) for gt in gt_values],
        *(function("gt") for function in functions),
    )
    assert actual == [describe_genotype(gt) for gt in gt_values]


def test_allele_remapping_preserves_separators_and_marks_unknown_indexes_missing(spark):
    cases = {
        "0/1": "0/3",
        "2|1": "1|3",
        "./2": "./1",
        "0/3": "0/.",
        "1": "3",
        "x/1|0": "./3|0",
        "1/9999999999": "3/.",
    }
    actual = evaluate(
        spark,
        "gt string",
        [(gt,) for gt in cases],
        genotypes.remap_allele_indexes(F.col("gt"), F.lit([3, 1])),
    )
    assert actual == [(gt,) for gt in cases.values()]


def test_loose_and_strict_codes(spark):
    cases = {
        ("0/0", 2): (-1, -1),
        ("0/1", 2): (0, None),
        ("0/2", 2): (1, 0),
        ("1/2", 1): (1, None),
        ("1/2", 2): (1, 1),
        ("1|1", 1): (1, None),
        ("0/11", 1): (1, None),
        (None, 1): (None, None),
    }
    code_exprs = [
        encode("gt", F.col("alt_no"))
        for encode in (genotypes.loose_code, genotypes.strict_code)
    ]
    assert evaluate(spark, "gt string, alt_no int", list(cases), *code_exprs) == list(
        cases.values()
    )


def test_unknown_sizes_are_never_oversize(spark):
    rows = [
        (svlen,)
        for svlen in (None, [], [None], [100_000], [-100_001], [5, None, 100_001])
    ]
    actual = evaluate(
        spark, "svlen array<bigint>", rows, calls.sv_size(), calls.is_oversize()
    )
    assert actual == [(None, False)] * 3 + [
        (100_000, False),
        (100_001, True),
        (100_001, True),
    ]


def test_classify_allele(spark):
    cases = {
        ("A", "g"): "snp",
        ("AC", "GT"): "mnp",
        ("A", "AT"): "indel",
        ("A", "a"): "other",
        ("N", "<DEL>"): "other",
    }
    actual = evaluate(
        spark,
        "ref string, alt string",
        list(cases),
        calls.classify_allele(F.col("ref"), F.col("alt")),
    )
    assert actual == [(allele_type,) for allele_type in cases.values()]


def test_parses_repeat_from_marker_name(spark):
    cases = {
        "I_5_T_(AT)n_Simple_repeat": ("(AT)n", "Simple_repeat"),
        "I_5_T_Tc1_DNA": ("Tc1", "DNA"),
        "I_5_T_a_b_c_d": ("a", "b_c"),
        "I_5_T": (None, None),
    }
    actual = evaluate(
        spark,
        "marker string",
        [(name,) for name in cases],
        *markers.parse_marker_repeat().values(),
    )
    assert actual == list(cases.values())


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    numbers = [-7, -6, 0, 5, 2**62 + 1]
    assert evaluate(
        spark, "n bigint", [(n,) for n in numbers], text.floor_div("n", 3)
    ) == [(n // 3,) for n in numbers]
