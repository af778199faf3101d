"""Test predicted variant consequences for two small genes against hand-computed results."""

import pytest

from svframes.plans.annotation import predict_transcript_effects
from tests.tables import call, write_input_tables, feature

# Gene a spans bases 101 to 1000 and has three exons; gene b spans 2001 to 3000 and has two.
FEATURES = [
    feature(1, "gene", 100, 1000, "a"),
    *(
        feature(2 + i, "exon", start, start + 100, "a")
        for i, start in enumerate([100, 400, 400, 900])
    ),
    feature(6, "gene", 2000, 3000, "b"),
    *(
        feature(7 + i, "exon", start, start + 100, "b")
        for i, start in enumerate([2000, 2900])
    ),
    feature(9, "exon", 300, 300, "a"),
    feature(10, "exon", 240, 260, None),
]

CASES = {
    ("DEL", 250, 260): {"a": ("intron_variant", "MODIFIER")},
    ("DEL", 421, 450): {"a": ("inframe_deletion", "MODERATE")},
    ("DEL", 421, 451): {"a": ("frameshift_variant", "HIGH")},
    ("DEL", 502, 600): {"a": ("splice_site_variant", "HIGH")},
    ("DEL", 503, 600): {"a": ("intron_variant", "MODIFIER")},
    ("DEL", 350, 550): {"a": ("exon_loss_variant&frameshift_variant", "HIGH")},
    ("DEL", 101, 1000): {"a": ("transcript_ablation", "HIGH")},
    ("DEL", 1200, 1900): {},
    ("DUP", 50, 1500): {"a": ("transcript_amplification", "HIGH")},
    ("DUP", 421, 450): {"a": ("inframe_insertion", "MODERATE")},
    ("INV", 1500, 50): {"a": ("inversion", "MODERATE")},
    ("INV", 700, 1500): {
        "a": ("feature_truncation&exon_loss_variant&inversion", "HIGH")
    },
    ("DUP", 700, 2500): dict.fromkeys(
        "ab", ("gene_fusion&coding_sequence_variant", "HIGH")
    ),
    ("INS", 450, 450): {"a": ("frameshift_variant", "HIGH")},
    ("BND", 300, 300): {"a": ("gene_fusion", "HIGH"), "b": ("gene_fusion", "HIGH")},
    ("BND", 310, 310): {"a": ("feature_truncation", "HIGH")},
    (None, 421, 430): {"a": ("coding_sequence_variant", "MODERATE")},
}
BREAKENDS = {300: "N[I:2500[", 310: "]X:2500]N"}


@pytest.fixture(scope="module")
def effects(spark, tmp_path_factory) -> list:
    calls = [
        call(
            call_id,
            pos,
            svtype=svtype,
            end_pos=end,
            svlen=[40],
            alt_allele=BREAKENDS.get(pos, "<SV>"),
        )
        for call_id, (svtype, pos, end) in enumerate(CASES)
    ]
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("genes"), sv_calls=calls * 2, feature_tracks=FEATURES
    )
    return predict_transcript_effects(spark, data_dir).collect()


@pytest.mark.parametrize("variant", CASES, ids=str)
def test_predicts_variant_consequences(effects, variant):
    variant_effects = [
        row for row in effects if (row.svtype, row.pos, row.end_pos) == variant
    ]
    assert sorted(
        (row.gene_id, (row.effect, row.impact)) for row in variant_effects
    ) == sorted(CASES[variant].items())
