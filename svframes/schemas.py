"""Schemas of the input tables and headers of the published text files."""

from __future__ import annotations

TABLE_SCHEMAS = {
    "sample_manifest": "sample_name string, file_name string",
    "sv_calls": (
        "call_id bigint, sample_name string, call_set string, chrom string, pos bigint, variant_id string, "
        "ref_allele string, alt_allele string, qual double, filter_status string, svtype string, "
        "svlen array<bigint>, end_pos bigint, ac array<int>, strands string, contig string, gt string, "
        "ft string, gq int, read_depth int, paired_reads int, split_reads int, called_at timestamp"
    ),
    "sv_beds": (
        "bed_id bigint, chrom string, start_pos bigint, end_pos bigint, supp int, svtype string, "
        "strand string, svtype_caller string, svpos_caller string, caller_label string, gt string, "
        "ann_allele string, effect string, impact string, transcript string, gene_id string"
    ),
    "sv_contigs": (
        "line_no bigint, chrom string, pos bigint, ref_allele string, alt_allele string, svtype string, "
        "contig string, group_gt string, samples string"
    ),
    "refseq_calls": (
        "chrom string, pos bigint, end_pos bigint, variant_id string, svtype string, svlen bigint, "
        "caller string, ref_allele string, alt_allele string, ann string, gt_ft string, samples string"
    ),
    "repeat_hits": (
        "chunk_file string, bit_score bigint, perc_div double, perc_del double, perc_ins double, "
        "query_key string, query_match_start bigint, query_match_end bigint, remaining_query string, "
        "repeat_strand string, repeat_name string, repeat_class string, repeat_seq_before_match string, "
        "repeat_match_start bigint, repeat_match_end string, rm_no int, multi_match string"
    ),
    "text_lines": "file_name string, file_kind string, line_no bigint, line_text string",
    "caller_vcf_lines": "file_name string, file_kind string, line_no bigint, line_text string",
    "strains": "strain string, coverage double, isotype string",
    "strain_pairs": "strain_i string, strain_j string, discordance bigint",
    "ibd_matches": (
        "strain1 string, ind1 int, strain2 string, ind2 int, chrom string, start_pos bigint, "
        "stop_pos bigint, lod double, minalleles int, ibdtrim double, r2window int, r2max double"
    ),
    "feature_tracks": (
        "feature_id bigint, track string, chrom string, start_pos bigint, end_pos bigint, payload string, "
        "tf_id string, tf_name string"
    ),
    "gene_ids": (
        "line_no bigint, taxon string, gene_id string, symbol string, sequence_name string, gene_status string"
    ),
    "gene_model": (
        "record_id bigint, chrom string, feature string, first_pos bigint, last_pos bigint, strand string, "
        "frame int, gene_id string, transcript_id string, biotype string"
    ),
}

# Maps the columns of a cleaned BED file to their header names.
CLEANED_BED_HEADER = {
    "chrom": "CHROM",
    "start_pos": "START",
    "end_pos": "END",
    "supp": "SUPPORT",
    "svtype": "SVTYPE",
    "strand": "STRAND",
    "svtype_caller": "SVTYPE_CALLER",
    "svpos_caller": "SVpos_CALLER",
    "sample_name": "SAMPLE",
    "caller": "CALLER",
    "gt": "GT",
    "ann_allele": "ANN_ALLELE",
    "effect": "EFFECT",
    "impact": "IMPACT",
    "svtype_clean": "SVTYPE_CLEAN",
    "transcript": "TRANSCRIPT",
    "sv_size": "SIZE",
    "high_eff": "HIGH_EFF",
    "gene_id": "GENE_ID",
}

# Maps the leading columns of a repeat genotype matrix to their header names.
MARKER_HEADER = {
    "chrom": "CHROM",
    "pos": "POS",
    "marker": "MARKER",
    "ref_allele": "REF",
    "alt_allele": "ALT",
}


def get_table_columns(table: str) -> list[tuple[str, str]]:
    """Return a table's (name, type) pairs in schema order."""
    return [tuple(column.split()) for column in TABLE_SCHEMAS[table].split(", ")]


def column_names(table: str) -> list[str]:
    return [name for name, _ in get_table_columns(table)]
