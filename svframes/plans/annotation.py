"""Jobs that annotate variants with genes, feature tracks and known variants.

A call's span is the closed interval from its lower breakpoint to its upper breakpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svframes.operators import annotations, filters, gene_model, overlap
from svframes.operators.annotations import RECORD_KEY
from svframes.operators.fusions import find_gene_fusions
from svframes.operators.transcripts import transcript_effects
from svframes.sinks.text import LINES_PER_FILE, write_delimited
from svframes.sinks.vcf import info_text, rewrite_vcfs, track_definition
from svframes.sinks.versioned import VersionedTable
from svframes.sources import vcf
from svframes.sources.inputs import read_input
from svframes.sources.lines import read_raw_lines
from svframes.sources.tables import read_table
from svframes.workspace import lookup_table, materialize, resolve_output_folder

__all__ = [
    "annotate_gene_effects",
    "predict_transcript_effects",
    "build_transcript_regions",
    "predict_gene_fusions",
    "annotate_feature_tracks",
    "annotate_vcf_tracks",
    "gene_burden",
    "track_bases_deleted",
    "match_known_svs",
    "load_gene_dictionary",
    "rename_ann_genes",
    "list_annotations",
    "effect_stats",
]


def annotate_gene_effects(
    spark: SparkSession, data_dir: str, track_config: str | None = None
) -> DataFrame:
    """Annotate each distinct variant span with its overlapping genes and its most severe effect on them.

    Effects in order of precedence are whole_gene (the span contains a gene), exon and intron. The first two
    have high impact. Calls known to be longer than 100 kb are excluded, as in the cohort's call sets.
    """
    spans = overlap.distinct_spans(
        filters.drop_oversize(read_table(spark, data_dir, "sv_calls"))
    )
    return overlap.gene_effects(
        spans, read_input(spark, data_dir, "feature_tracks", track_config)
    )


def predict_transcript_effects(
    spark: SparkSession, data_dir: str, track_config: str | None = None
) -> DataFrame:
    """Predict each variant's consequences per transcript, such as frameshift, splice change or gene fusion.

    Consequences are '&'-delimited Sequence Ontology terms, most severe first. No size filter is applied.
    """
    calls = read_table(spark, data_dir, "sv_calls")
    return transcript_effects(
        calls, read_input(spark, data_dir, "feature_tracks", track_config)
    )


def build_transcript_regions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gtf_file: str | None = None,
) -> DataFrame:
    """Split each valid transcript in the gene model into coding, untranslated and intron regions.

    Overwrites the regions table and writes invalid transcripts to a separate table with their rejection reasons.
    """
    output_folder = resolve_output_folder(spark, out_dir, "transcripts")
    model = read_input(spark, data_dir, "gene_model", gtf_file)
    validated = materialize(gene_model.validate_transcripts(model))
    invalid_transcripts = validated.dropna(subset="reason").select(
        "transcript_id", "reason"
    )
    VersionedTable(spark, f"{output_folder}/unusable_transcripts").replace(
        invalid_transcripts
    )
    table = VersionedTable(spark, f"{output_folder}/transcript_regions")
    table.replace(gene_model.transcript_regions(model, validated))
    return table.read()


def predict_gene_fusions(
    spark: SparkSession, data_dir: str, regions_table: str | None = None
) -> DataFrame:
    """Predict head-to-tail fusions between transcripts of two genes, and whether the reading frame is preserved.

    A variant is identified by the lowest call_id among calls with the same position, type and allele.
    Transcripts are read from gene_model, or from the table written by build_transcript_regions.
    """
    if regions_table:
        regions = VersionedTable(spark, regions_table).read()
    else:
        model = read_table(spark, data_dir, "gene_model")
        regions = gene_model.transcript_regions(
            model, gene_model.validate_transcripts(model)
        )
    return find_gene_fusions(read_table(spark, data_dir, "sv_calls"), regions)


def annotate_feature_tracks(
    spark: SparkSession, data_dir: str, track_config: str | None = None
) -> DataFrame:
    """Annotate the spans of passing variants with overlapping features from every track except the gene track.

    A span with no overlaps produces one row with an empty track. Calls over 100 kb are excluded.
    """
    spans = overlap.distinct_spans(
        filters.drop_oversize(filters.passing(read_table(spark, data_dir, "sv_calls")))
    )
    labels = overlap.track_labels(
        spans, _read_label_tracks(spark, data_dir, track_config)
    )
    return spans.join(labels, overlap.SPAN, "left").fillna(
        {"track": "", "n_features": 0}
    )


def annotate_vcf_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vcf_files: str | None = None,
    track_config: str | None = None,
    lines_per_file: int = LINES_PER_FILE,
) -> DataFrame:
    """Rewrite VCF files with an INFO field for each feature track a record overlaps, and return the added fields.

    Each field is named after its track and lists the feature labels in position order. Definitions
    for the fields used in each file are added to its header.
    """
    lines = read_raw_lines(spark, data_dir, "vcf", vcf_files)
    records = vcf.records(vcf.check_lines(lines), keep=("line_text",))
    projected = materialize(
        records.select(
            *RECORD_KEY, "chrom", "pos", "end_pos", "ref_allele", "line_text"
        )
    )
    annotated = overlap.with_track_items(
        projected, _read_label_tracks(spark, data_dir, track_config)
    )
    annotated = materialize(annotated.withColumn("track_info", info_text("items")))

    keys_by_file = annotated.select(
        "file_name", F.explode("items.key").alias("key")
    ).groupBy("file_name")
    definitions_by_file = lookup_table(
        keys_by_file.agg(
            F.sort_array(F.collect_set(track_definition("key"))).alias("definitions")
        )
    )
    definitions = F.when(F.col("line_text").startswith("#CHROM"), F.col("definitions"))
    rewrite_vcfs(
        lines.join(definitions_by_file, "file_name", "left").withColumn(
            "line_text", F.concat_ws("\n", definitions, "line_text")
        ),
        annotated.withColumn("line_text", vcf.with_more_info(F.col("track_info"))),
        f"{resolve_output_folder(spark, out_dir, 'track-annotated')}/annotated.vcf",
        lines_per_file,
    )
    return annotated.select(*RECORD_KEY, "track_info")


def gene_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passing carrier calls that overlap each gene's exons, and the samples with such calls."""
    carrier_calls = filters.filter_passing_carriers(
        read_table(spark, data_dir, "sv_calls")
    )
    burden = overlap.exon_burden(
        carrier_calls, read_table(spark, data_dir, "feature_tracks")
    )
    burden_with_names = annotations.with_gene_names(
        burden, annotations.gene_dictionary(read_table(spark, data_dir, "gene_ids"))
    )
    return burden_with_names.select(
        "gene_id", "gene_name", "n_calls", "n_samples", "n_hom_deleted"
    )


def track_bases_deleted(
    spark: SparkSession, data_dir: str, track_config: str | None = None
) -> DataFrame:
    """Count the distinct bases removed by passing deletions, per sample and feature track."""
    carrier_calls = filters.filter_passing_carriers(
        read_table(spark, data_dir, "sv_calls")
    )
    deletions = carrier_calls.filter(
        (F.col("svtype") == "DEL") & (F.col("end_pos") >= F.col("pos"))
    )
    return overlap.deleted_bases(
        deletions, read_input(spark, data_dir, "feature_tracks", track_config)
    )


def match_known_svs(
    spark: SparkSession, data_dir: str, bed_files: str | None = None
) -> DataFrame:
    """Classify variants as known or novel by 50% reciprocal overlap with a prior study's sites of the same type."""
    is_interval_sv = F.col("svtype").isin("DEL", "DUP", "INV")
    calls = filters.passing(read_table(spark, data_dir, "sv_calls")).select(
        "chrom", "pos", "end_pos", "svtype"
    )
    bed_records = read_input(spark, data_dir, "sv_beds", bed_files).select(
        "chrom", "start_pos", "end_pos", "svtype"
    )
    sites = calls.filter(is_interval_sv & (F.col("end_pos") >= F.col("pos"))).distinct()
    known_sites = bed_records.filter(
        is_interval_sv & (F.col("end_pos") >= F.col("start_pos"))
    ).distinct()
    return overlap.reciprocal_matches(
        sites, known_sites.toDF("chrom", "known_start", "known_end", "svtype")
    )


def load_gene_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gene_file: str | None = None,
) -> DataFrame:
    """Build the lookup table from live gene ID to display name and overwrite the stored table.

    The name is the gene's latest symbol, falling back to its sequence name.
    """
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir, 'genes')}/gene_dictionary"
    )
    table.replace(
        annotations.gene_dictionary(read_input(spark, data_dir, "gene_ids", gene_file))
    )
    return table.read()


def rename_ann_genes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vcf_files: str | None = None,
    dictionary: str | None = None,
    lines_per_file: int = LINES_PER_FILE,
) -> DataFrame:
    """Rewrite annotated VCF files, replacing gene IDs in the ANN gene name field with display names.

    Names are read from gene_ids, or from a dictionary written by load_gene_dictionary. Malformed
    lines are dropped; the files are otherwise unchanged.
    """
    if dictionary:
        gene_names = VersionedTable(spark, dictionary).read()
    else:
        gene_names = annotations.gene_dictionary(
            read_table(spark, data_dir, "gene_ids")
        )
    lines = read_raw_lines(spark, data_dir, "vcf", vcf_files)
    records = annotations.rename_genes(
        vcf.records(vcf.check_lines(lines), keep=("line_text",)), gene_names
    )
    updated_line = vcf.with_info_value("ANN", F.col("ann"))
    renamed = materialize(
        records.select(*RECORD_KEY, "ann", "n_renamed", updated_line.alias("line_text"))
    )
    rewrite_vcfs(
        lines,
        renamed,
        f"{resolve_output_folder(spark, out_dir, 'renamed')}/renamed.vcf",
        lines_per_file,
    )
    return renamed.drop("line_text")


def list_annotations(
    spark: SparkSession, data_dir: str, vcf_files: str | None = None
) -> DataFrame:
    """Explode the ANN field of VCF records into one row per annotation."""
    return annotations.explode_annotations(
        vcf.records(vcf.check_lines(read_raw_lines(spark, data_dir, "vcf", vcf_files)))
    )


def effect_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vcf_files: str | None = None,
) -> DataFrame:
    """Count annotations, records and genes by effect term and impact, and also write the report as CSV."""
    report = annotations.build_effect_report(
        list_annotations(spark, data_dir, vcf_files)
    )
    write_delimited(
        report,
        f"{resolve_output_folder(spark, out_dir, 'effects')}/effect_stats.csv",
        extension="csv",
    )
    return report


def _read_label_tracks(
    spark: SparkSession, data_dir: str, track_config: str | None
) -> DataFrame:
    return read_input(spark, data_dir, "feature_tracks", track_config).filter(
        F.col("track") != "gene"
    )
