"""Parse the ANN field of annotated records and map gene ids to display names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from svframes.functions.text import null_if, to_string_or_default, pieces
from svframes.operators.joins import LookupTable
from svframes.workspace import measure

RECORD_KEY = ["file_name", "line_no"]
ANN_FIELDS = ("ann_allele", "effect", "impact", "gene_name", "gene_id")
_GENE_NAME_INDEX = ANN_FIELDS.index("gene_name")


def gene_dictionary(gene_ids: DataFrame) -> DataFrame:
    """Return each live gene's display name: its latest symbol, falling back to its sequence name."""
    display_name = F.coalesce(null_if("symbol", ""), "sequence_name", F.lit(""))
    live_genes = gene_ids.filter(F.col("gene_status") == "Live")
    return live_genes.groupBy("gene_id").agg(
        F.max_by(display_name, "line_no").alias("gene_name")
    )


def with_gene_names(df: DataFrame, gene_lookup: DataFrame) -> DataFrame:
    """Add gene_name, which falls back to the gene_id."""
    return df.join(gene_lookup, "gene_id", "left").withColumn(
        "gene_name", F.coalesce("gene_name", "gene_id")
    )


def explode_annotations(records: DataFrame) -> DataFrame:
    """Explode each record's ANN value into one row per entry. Entry 1 is the one used in BED output."""
    entries = records.select(
        *RECORD_KEY,
        "chrom",
        "pos",
        F.posexplode(pieces("ann", ",")).alias("place", "entry"),
    )
    return entries.withColumn("entry", pieces("entry", "|")).select(
        *RECORD_KEY,
        (F.col("place") + 1).alias("entry_no"),
        "chrom",
        "pos",
        *(
            to_string_or_default(F.get("entry", idx), "").alias(name)
            for idx, name in enumerate(ANN_FIELDS)
        ),
    )


def rename_genes(records: DataFrame, gene_lookup: DataFrame) -> DataFrame:
    """Replace gene ids in the name field of ``ann`` with gene names, and count the replacements in ``n_renamed``.

    Only each record's distinct ids are joined to the lookup table; the ANN string is rewritten in place.
    """

    def get_name_field(entry: Column) -> Column:
        return F.get(pieces(entry, "|"), _GENE_NAME_INDEX)

    entries = pieces("ann", ",")
    gene_ids = records.select(
        *RECORD_KEY,
        F.explode(F.array_distinct(F.transform(entries, get_name_field))).alias(
            "gene_id"
        ),
    )
    matches_by_record = (
        LookupTable(gene_lookup).join_to(gene_ids, ["gene_id"]).groupBy(*RECORD_KEY)
    )
    name_maps = matches_by_record.agg(
        F.map_from_entries(F.collect_list(F.struct("gene_id", "gene_name"))).alias(
            "names"
        )
    )

    def replace_name_field(entry: Column, name: Column) -> Column:
        fields = pieces(entry, "|")
        before = F.slice(fields, 1, _GENE_NAME_INDEX)
        after = F.slice(fields, _GENE_NAME_INDEX + 2, F.length(entry))
        return F.when(
            name.isNotNull(), F.concat_ws("|", before, name, after)
        ).otherwise(entry)

    return (
        records.join(name_maps, RECORD_KEY, "left")
        .withColumn(
            "names",
            F.transform(
                entries, lambda entry: F.try_element_at("names", get_name_field(entry))
            ),
        )
        .withColumns(
            {
                "ann": F.array_join(
                    F.zip_with(entries, "names", replace_name_field), ","
                ),
                "n_renamed": F.coalesce(
                    F.array_size(F.array_compact("names")), F.lit(0)
                ).cast("bigint"),
            }
        )
        .drop("names")
    )


def build_effect_report(entries: DataFrame) -> DataFrame:
    """Count annotations, records and genes by effect term and impact."""
    terms = entries.withColumn(
        "effect", F.explode(F.array_distinct(pieces("effect", "&")))
    )
    per_gene = terms.select(
        *RECORD_KEY,
        "effect",
        "impact",
        F.posexplode(pieces("gene_id", "&")).alias("place", "gene"),
    )
    is_first_gene = F.col("place") == 0
    counts = per_gene.groupBy("effect", "impact").agg(
        F.count_if(is_first_gene).alias("n_annotations"),
        F.count_distinct(*RECORD_KEY).alias("n_records"),
        F.count_distinct(null_if("gene", "")).alias("n_genes"),
    )
    counts, totals = measure(counts, annotations=F.sum("n_annotations"))
    return counts.withColumn(
        "annotation_share", F.col("n_annotations") / (totals["annotations"] or 1)
    )
