"""Seeded random generator for a study dataset with frequent edge-case values and key collisions.

All data, including the corrupted lines, is synthetic.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.tables import START, make_hit, make_match, make_text_file_rows

SAMPLES = [
    "AB1",
    "ab1",
    "CB_4856",
    "JU.25`8",
    "N 2",
    "NA",
    "Ωmega",
    "Ａ",
    "\U0001d400",
    "10",
    "9",
    "chrom",
]
CHROMS = ["I", "I", "II", "IV", "V", "X", "MtDNA", "Un_07", "x"]
GENOTYPES = ["0/0", "0/1", "1/1"] * 7 + [
    *(
        "./.",
        "./1",
        "1/.",
        ".",
        "",
        "1",
        "0",
        "0|1",
        "1|1",
        "1/0",
        "1/2",
        "0/2",
        "2/2",
        "2|1",
    ),
    *(
        "0/1/1",
        "01/1",
        "00/0",
        "10/1",
        "0/11",
        "7/7",
        "-1/1",
        "a/1",
        "1/1 ",
        "١/1",
        "0/" + "9" * 18,
        "1/" + "9" * 19,
    ),
]
TYPES = ["DEL"] * 4 + ["DUP", "DUP", "INV", "INV", "INS", "BND", "TRA", "del", "", None]
REFS = ["N", "A", "A", "AC", "ACG", "ATG", "c", ""]
ALTS = ["<DEL>"] * 4 + [
    "<DUP>",
    "T",
    "T,TG",
    "g",
    "A[II:77[",
    "N",
    "T,<DEL>,T",
    "",
    "A,",
    "GT",
]
FILTERS = ["PASS"] * 8 + ["MinQUAL", "MinGQ;Ploidy", "pass", "", None]
GENES = ["g1", "g2", "g3", "G1", "γ4", "", None]
REPEAT_NAMES = ["Tc1", "Tc1", "(AT)n", ")n", ")n", "CELE_14", "CELE", "NA", None]
REPEAT_CLASSES = ["DNA/Tc1"] * 2 + [
    "Simple_repeat",
    "Satellite",
    "Unknown",
    "Low_complexity",
    "14_DNA",
    "DNA",
    None,
]
TRACKS = ["gene", "gene", "exon", "exon", "exon", "tf_site", "promoter", "histone"]

# Loci lie on the boundaries of the bins that the operators use, and one exceeds the 32-bit range.
LOCI = [1, 2048, 16_384, 99_990, 200_000, 1 << 20, (1 << 32) + 5]
SIZES = [
    0,
    1,
    29,
    30,
    31,
    64,
    300,
    300,
    999,
    1000,
    1001,
    20_000,
    100_000,
    100_001,
    3_000_000,
]
JITTER_OFFSETS = [0, 0, 0, 0, 1, 30, 31, 64, 299, 300, 301, 1000, 1001, 2000]


class EdgeCaseStudy:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        contigs = self.sv_contigs()
        refseq_calls = self.refseq_calls()
        return {
            "sample_manifest": self.sample_manifest(),
            "sv_calls": self.sv_calls(),
            "sv_beds": self.sv_beds(),
            "sv_contigs": contigs,
            "refseq_calls": refseq_calls,
            "repeat_hits": self.repeat_hits(contigs, refseq_calls),
            "text_lines": self.shuffled(
                self.vcf_lines() + self.report_lines() + self.matrix_lines()
            ),
            "strains": self.strains(),
            "strain_pairs": self.strain_pairs(),
            "ibd_matches": self.ibd_matches(),
            "feature_tracks": self.feature_tracks(),
            "gene_ids": self.gene_ids(),
            "caller_vcf_lines": self.shuffled(self.vcf_lines()),
            "gene_model": self.gene_model(),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def some(self, choices, max_count: int) -> list:
        return self.random.choices(choices, k=self.random.randint(1, max_count))

    def shuffled(self, rows: list) -> list:
        return self.random.sample(rows, len(rows))

    def with_copies(self, rows: list) -> list:
        return self.shuffled(rows + self.random.choices(rows, k=len(rows) // 8))

    def position(self) -> int:
        return self.pick(*LOCI) + self.pick(*JITTER_OFFSETS)

    def gene_list(self) -> str:
        return "&".join(self.some(GENES[:-1], 3))

    def sample_manifest(self) -> list[dict]:
        files = [
            (name, name + suffix)
            for name in [*SAMPLES[1:], "idle"]
            for suffix in (".bam", ".bam.bai")
        ]
        return self.with_copies(
            [
                dict(sample_name=name, file_name=file_name)
                for name, file_name in files[1:]
            ]
        )

    def sv_calls(self) -> list[dict]:
        def make_variant() -> dict:
            pos, size = self.position(), self.pick(*SIZES)
            return {
                "chrom": self.pick(*CHROMS),
                "pos": pos,
                "end_pos": self.pick(
                    pos + size, pos + size, pos + size, pos, max(pos - size, 0), None
                ),
                "svlen": self.pick(
                    [-size], [-size], [size], [None, size], [5, -size], [None], [], None
                ),
                "svtype": self.pick(*TYPES),
                "alt_allele": self.pick(*ALTS),
            }

        sites = [make_variant() for _ in range(70)]
        call_sets = self.random.choices(
            ["manta", "smoove", "recall", "Manta"], [9, 9, 12, 1], k=3000
        )
        calls = [
            (
                self.pick(*sites)
                if call_set == "recall" or call_id % 3 == 0
                else make_variant()
            )
            | {
                "call_id": call_id,
                "call_set": call_set,
                "sample_name": self.pick(
                    *(SAMPLES[:-1] if call_set == "manta" else SAMPLES)
                ),
                "variant_id": self.pick("v1", "", None),
                "ref_allele": self.pick(*REFS),
                "qual": self.pick(
                    0.0,
                    0.125,
                    2.675,
                    1.005,
                    999.0,
                    1e17,
                    -0.001,
                    float("nan"),
                    float("inf"),
                    None,
                ),
                "filter_status": self.pick(*FILTERS),
                "ac": self.pick([0], [1, None], None),
                "strands": self.pick("+-", "++", None),
                "contig": self.pick("ACGT", "", None),
                "gt": self.pick(*GENOTYPES, None),
                "ft": self.pick(*FILTERS),
                **{
                    name: self.pick(0, 7, 2**31 - 1, -1, None)
                    for name in ("gq", "read_depth")
                },
                **{
                    name: self.pick(0, 3, 2**31 - 1, None)
                    for name in ("paired_reads", "split_reads")
                },
                "called_at": START
                + timedelta(
                    hours=self.random.randrange(200) / 2,
                    microseconds=self.pick(0, 0, 1),
                ),
            }
            for call_id, call_set in enumerate(call_sets)
        ]
        return self.with_copies(calls)

    def sv_beds(self) -> list[dict]:
        def make_row(bed_id: int) -> dict:
            start = self.pick(*LOCI)
            return {
                "bed_id": bed_id,
                "chrom": self.pick(*CHROMS, "CHROM"),
                "start_pos": start,
                "end_pos": self.pick(
                    start + 300,
                    start + 599,
                    start + 100_000,
                    start + 64,
                    start,
                    start - 1,
                    None,
                ),
                "supp": self.pick(1, 2, None),
                "svtype": self.pick(*TYPES),
                "strand": self.pick("+-", "--", None),
                "svtype_caller": self.pick(*TYPES, "NaN", "NA", "DEL,DUP", "DEL,TRA"),
                "svpos_caller": self.pick(
                    "I_1-I_9", "NaN", 'a "quote"', "a\ttab", "a\nbreak", None
                ),
                "caller_label": self.pick(*SAMPLES)
                + self.pick("_manta", "_manta", "_smoove", "_smoove", "_", ""),
                "gt": self.pick("1/1", "1/1", "1/1", "0/1", "1|1", None),
                "ann_allele": self.pick("<DEL>", None),
                "effect": self.pick("exon", "", None),
                "impact": self.pick("HIGH", "LOW", "high", "", None),
                "transcript": self.pick(self.gene_list(), "", None),
                "gene_id": self.pick(self.gene_list(), "", None),
            }

        return self.shuffled([make_row(bed_id) for bed_id in range(1200)])

    def sv_contigs(self) -> list[dict]:
        motifs = ["".join(self.random.choices("ACGT", k=400)) for _ in range(4)]

        def make_row(line_no: int) -> dict:
            entries = [
                name + self.pick(":.", ":PASS", ":PASS:x", ":MinGQ", ":", "")
                for name in self.some(SAMPLES, 9)
            ]
            contig = self.pick(*motifs)[: self.pick(400, 400, 390, 324, 200, 21, 20)]
            return {
                "line_no": line_no,
                "chrom": self.pick("I", "I", "X", "Un_07"),
                "pos": self.pick(*LOCI),
                "ref_allele": self.pick("A", "A", "AC", "N"),
                "alt_allele": self.pick("<INS>", "T,TG", "N"),
                "svtype": self.pick(*TYPES),
                "contig": self.pick(*[contig] * 8, contig.lower(), "NA", "", None),
                "group_gt": self.pick(*GENOTYPES, None),
                "samples": self.pick(*[",".join(entries)] * 9, "", None),
            }

        return self.shuffled([make_row(line_no) for line_no in range(1, 400)])

    def refseq_calls(self) -> list[dict]:
        def make_row() -> dict:
            pos = self.pick(*LOCI)
            samples = self.some(SAMPLES, 14)
            entries = [
                self.pick(*GENOTYPES) + self.pick(":.", ":PASS", ":PASS:x", ":low", "")
                for _ in samples
            ]
            return {
                "chrom": self.pick("I", "X", "Un_07"),
                "pos": pos,
                "end_pos": self.pick(*[pos + 50, pos + 60] * 5, None),
                "variant_id": self.pick(*"." * 9, "", None),
                "svtype": self.pick("DEL", "DUP"),
                "svlen": 50,
                "caller": "smoove",
                "ref_allele": self.pick("A", "A", "AC", "N"),
                "alt_allele": self.pick("<INS>", "T,TG", "N"),
                "ann": self.pick(".", "a b"),
                "gt_ft": ",".join(entries + self.pick(*[[]] * 9, ["1/1:."])),
                "samples": ",".join(samples),
            }

        return self.with_copies([make_row() for _ in range(200)])

    def repeat_hits(self, contigs: list[dict], refseq_calls: list[dict]) -> list[dict]:
        lines_by_site = {}
        for row in contigs:
            site = row["chrom"], row["pos"], row["ref_allele"], row["alt_allele"]
            lines_by_site.setdefault(site, []).append(row["line_no"])
        keys = [
            f"CONTIGS={min(numbers)}-{max(numbers)}={site[0]}_{site[1]}"
            for site, numbers in lines_by_site.items()
        ]
        keys += [
            "{chrom}-{pos}-{end_pos}_{svtype}".format(**row) for row in refseq_calls
        ] + ["CONTIGS=1", ""]
        chunk_files = ["one.out", "dir/two.out", "a=b %.out"]
        hits = [
            make_hit(
                key,
                self.pick(10, 20, 20, 30),
                self.pick(*REPEAT_NAMES),
                self.pick(*REPEAT_CLASSES),
            )
            | {"chunk_file": self.pick(*chunk_files)}
            for key in self.random.choices(keys, k=700)
        ]
        unnamed = [
            make_hit(key, 25, self.pick(")n", None), "RC/Helitron")
            for key in self.random.choices(keys, k=30)
        ]
        return self.with_copies(
            [
                *hits,
                *unnamed,
                make_hit("nowhere", 5, None, None, chunk_file="orphans.out"),
            ]
        )

    def damaged(self, fields: list[str], separator: str) -> str:
        return separator.join(
            self.pick(*[fields] * 12, fields[:-1], fields[:3], [*fields, "x", "y"], [])
        )

    def number(self) -> str:
        return self.pick(
            *[str(self.position())] * 12,
            "007",
            "-5",
            "1e3",
            "",
            "9" * 18,
            "9" * 19,
            "+1",
            "１",
        )

    def vcf_lines(self) -> list[dict]:
        def make_annotation() -> str:
            effect = self.pick("stop", "stop&splice&stop", "intron", "")
            gene = self.pick(self.gene_list(), "g1", "g2")
            fields = [
                "T",
                effect,
                self.pick("HIGH", "LOW", ""),
                gene,
                self.gene_list(),
                "",
                "g1",
            ]
            return "|".join(fields[: self.pick(7, 7, 7, 5, 4, 3, 0)])

        def make_record(samples: list[str] | None) -> str:
            info_entries = [
                *(
                    "IMPRECISE",
                    "IMPRECISE=1",
                    "SVTYPE=DEL",
                    "SVTYPE=",
                    "SVTYPE=.",
                    "CIEND=5",
                    "END",
                    "XANN=a|b|c|g1",
                ),
                *(
                    f"END={self.number()}",
                    f"SVLEN=-{self.number()},{self.number()}",
                    "ANN=.",
                ),
                *[
                    "ANN="
                    + ",".join(make_annotation() for _ in range(self.pick(1, 2, 4)))
                ]
                * 4,
            ]
            fields = [
                self.pick(*CHROMS),
                self.number(),
                self.pick(".", "v1"),
                self.pick(*REFS, "A", "A"),
            ]
            fields += [
                self.pick(*ALTS, "T", "T", "a", "."),
                self.pick("30", "1.5", ".", "1e2", "-1", "NaN"),
            ]
            fields += [
                self.pick("PASS", ".", "q10"),
                ";".join(self.some(info_entries, 5)),
            ]
            if samples is not None:
                format_keys = self.pick(
                    "GT", "GT:FT:DP", "GT:FT:DP", "DP:GT", "GT:GT:DP", "FT"
                ).split(":")
                fields += [
                    ":".join(format_keys),
                    *(make_sample_field(format_keys) for _ in samples),
                ]
            return self.damaged(fields, "\t")

        def make_sample_field(format_keys: list[str]) -> str:
            values = {
                "GT": GENOTYPES,
                "FT": ["PASS", ".", "low", ""],
                "DP": ["12", "0", "31", ".", "-3", "9" * 18],
            }
            return ":".join(
                [self.pick(*values[key]) for key in format_keys][
                    : self.pick(3, 3, 3, 2, 1)
                ]
            )

        def make_file(
            name: str, samples: list[str] | None, has_header: bool = True
        ) -> list[dict]:
            columns = "#CHROM POS ID REF ALT QUAL FILTER INFO".split()
            columns += [] if samples is None else ["FORMAT", *samples]
            header = (
                ["\t".join(columns), make_record(samples), "#CHROM\tagain", "# remark"]
                if has_header
                else []
            )
            records = [make_record(samples) for _ in range(90)]
            return make_text_file_rows(
                name,
                "vcf",
                [
                    "##fileformat=VCFv4.2",
                    make_record(samples),
                    *header,
                    *records,
                    *records[:5],
                ],
            )

        return [
            *make_file("all.vcf", self.shuffled(SAMPLES)),
            *make_file("dir/twice.vcf", ["ab1", "AB1", "ab1", "extra"]),
            *make_file("one.vcf", ["N 2"]),
            *make_file("format only.vcf", []),
            *make_file("sites.vcf", None),
            *make_file("headless.vcf", ["AB1"], has_header=False),
        ]

    def report_lines(self) -> list[dict]:
        def make_line() -> str:
            percentages = [
                self.pick(*["1.5", "0", "12.25"] * 8, "x", "-1", "1e1")
                for _ in range(3)
            ]
            fields = [
                self.number(),
                *percentages,
                "key",
                self.number(),
                self.number(),
                "(5)",
                self.pick("+", "C"),
            ]
            fields += [
                self.pick("Tc1", "NA"),
                "DNA/Tc1",
                "(0)",
                self.pick("7", "(7)"),
                "9",
                "1",
                *self.pick([], ["*"]),
            ]
            return (
                self.pick("", "  ", "\t")
                + self.damaged(fields, self.pick(" ", "   ", " \t"))
                + self.pick("", " ")
            )

        lines = [make_line() for _ in range(150)]
        return make_text_file_rows("a.out", "repeat_out", lines) + make_text_file_rows(
            "b.out", "repeat_out", [make_line()]
        )

    def matrix_lines(self) -> list[dict]:
        def make_line(samples: list[str]) -> str:
            pos = self.pick(*LOCI)
            alt = self.pick("T", "T", "T,TG", "T,,G", "N")
            repeat = self.pick(
                "_Tc1_DNA",
                "_)n_RC",
                "_(AT)n_Simple_repeat",
                "_x_Unknown",
                "_a_b_c_d",
                "_x",
                "_x_",
                "",
            )
            marker = f"I_{pos}_{self.pick('T', 'G')}{repeat}"
            fields = [
                "I",
                self.pick(*[str(pos)] * 9, "x"),
                marker,
                self.pick("A", "A", "C", "N"),
                alt,
            ]
            genotypes = self.pick(
                GENOTYPES, GENOTYPES, ["0/0", "1/1"], ["0/0"], ["0/1"], ["./."]
            )
            sample_fields = [
                self.pick(*genotypes, "NA").strip() or "NA" for _ in samples
            ]
            return self.damaged(fields + sample_fields, self.pick("\t", " ", "  "))

        def make_file(name: str, samples: list[str], n_lines: int) -> list[dict]:
            header = "\t".join(["CHROM", "POS", "MARKER", "REF", "ALT", *samples])
            return make_text_file_rows(
                name, "gmatrix", [header, *(make_line(samples) for _ in range(n_lines))]
            )

        sample_names = [name for name in SAMPLES if " " not in name]
        return [
            *make_file("b.tsv", self.shuffled(sample_names), 200),
            *make_file("a.tsv", [*sample_names[3:], sample_names[4], "late"], 120),
            *make_file("empty.tsv", ["never"], 0),
            *make_file("bare.tsv", [], 10),
            *make_file("headless.tsv", ["never"], 5)[1:],
        ]

    def strain(self) -> str:
        return self.pick(*(f"S{index}" for index in range(60)), *SAMPLES, "LSJ1", "")

    def strains(self) -> list[dict]:
        depths = [20.0, 20.5, 35.0, 60.0, 3.0, float("nan"), float("inf"), None]
        labels = ["i1", "I1", "i1 ", "", None]
        rows = [
            dict(
                strain=self.strain(),
                coverage=self.pick(*depths),
                isotype=self.pick(*labels),
            )
            for _ in range(250)
        ]
        return self.with_copies(rows)

    def strain_pairs(self) -> list[dict]:
        counts = [
            0,
            699,
            -3,
            700,
            700,
            725,
            750,
            9_999,
            10_000,
            10_001,
            250_000,
            1_000_000,
            1_000_001,
            None,
        ]
        rows = [
            dict(
                strain_i=self.strain(),
                strain_j=self.strain(),
                discordance=self.pick(*counts),
            )
            for _ in range(300)
        ]
        return self.with_copies(rows)

    def ibd_matches(self) -> list[dict]:
        strains = [*SAMPLES, "PX174", "RC301"]
        markers = sorted(
            {
                0,
                1,
                11,
                111,
                1111,
                101_111,
                201_112,
                1_201_112,
                *(self.position() for _ in range(400)),
            }
        )

        def make_row() -> dict:
            start_index = self.random.randrange(len(markers))
            end_index = min(
                start_index + self.pick(1, 1, 2, 5, 9, 30, 70, 0, -1), len(markers) - 1
            )
            chrom = self.pick("I", "I", "I", "II", "III", "IV", "V", "X", "x")
            return make_match(
                self.pick(*strains),
                self.pick(*strains),
                markers[start_index],
                markers[end_index],
                chrom,
            )

        return self.with_copies(
            [make_row() for _ in range(450)]
            + [make_match("alone", "alone", 5, 5, "Un_07")]
        )

    def gene_model(self) -> list[dict]:
        defects = [
            {"strand": None},
            {"strand": "."},
            {"chrom": "V"},
            {"gene_id": "g9"},
            {"last_pos": 0},
        ]
        rows = []
        for transcript_no in range(150):
            start = max(self.position() - self.random.randrange(120), 1)
            common_fields = dict(
                chrom=self.pick(*CHROMS),
                strand=self.pick("+", "-"),
                gene_id=self.pick(*GENES[:-1]),
            )
            for feature in self.some(
                ["exon", "exon", "exon", "CDS", "CDS", "stop_codon", "transcript"], 12
            ):
                pos = start + self.random.randrange(150)
                feature_fields = dict(
                    first_pos=pos,
                    last_pos=pos + self.pick(0, 2, 9, 20, 40),
                    feature=feature,
                )
                defect = (
                    self.pick(*defects, {"transcript_id": None})
                    if self.random.random() < 0.03
                    else {}
                )
                rows.append(
                    common_fields
                    | feature_fields
                    | {"transcript_id": f"t{transcript_no}"}
                    | defect
                )
        return [
            row | {"record_id": record_id}
            for record_id, row in enumerate(self.with_copies(rows))
        ]

    def feature_tracks(self) -> list[dict]:
        def make_row(feature_id: int) -> dict:
            start = self.position() - self.pick(0, 1)
            return {
                "feature_id": feature_id,
                "track": self.pick(*TRACKS),
                "chrom": self.pick(*CHROMS),
                "start_pos": start,
                "end_pos": start + self.pick(*SIZES, -1),
                "payload": self.pick(*GENES),
                "tf_id": self.pick("t1", "", None),
                "tf_name": self.pick("α", None),
            }

        return self.shuffled([make_row(feature_id) for feature_id in range(300)])

    def gene_ids(self) -> list[dict]:
        return [
            {
                "line_no": line_no,
                "taxon": "1",
                "gene_id": self.pick(*GENES[:-1], "g1&g2"),
                "symbol": self.pick("abc-1", "g2", "$1\\", " ", "", None),
                "sequence_name": self.pick("Y1.1", "a,b", "", None),
                "gene_status": self.pick("Live", "Live", "live", "Dead", None),
            }
            for line_no in self.shuffled(list(range(1, 25)))
        ]
