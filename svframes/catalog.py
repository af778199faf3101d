"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from svframes.plans import (
    annotation,
    call_sets,
    cohort_run,
    deliveries,
    genetics,
    haplotypes,
    ingest,
    isotypes,
    kinship,
    learning,
    population,
    repeat_run,
    repeats,
    reports,
)
from svframes.streaming import calls as streams

# Job modules, grouped by their heading in the job list.
JOB_MODULES_BY_TOPIC = {
    "Calls to population matrix": (cohort_run, call_sets, population),
    "Annotation": (annotation,),
    "Repeats and their kinship": (repeat_run, repeats, kinship),
    "Haplotypes and sweeps": (haplotypes,),
    "Isotypes": (isotypes,),
    "Population genetics": (genetics,),
    "Files and deliveries": (ingest, deliveries),
    "Quality reports": (reports,),
    "Streams": (streams,),
    "Models": (learning,),
}

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for modules in JOB_MODULES_BY_TOPIC.values()
    for module in modules
    for name in module.__all__
}
