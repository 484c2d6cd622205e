"""Detect licence statements in documents, including reworded or filled-in variants.

A span of a document matches a template if patience alignment covers enough of the template's
words after insertion penalties are applied (see ``license_matcher``).

The scan is a single pass with no shuffle. Only the templates are broadcast.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, get, lit, size
from pyspark.sql.pandas.types import from_arrow_schema

from fluxloom.llm.corpus import document_id, select_text_bytes
from fluxloom.llm.license_matcher import LicenseMatcher
from fluxloom.llm.license_templates import TEMPLATES, LicenseTemplate
from fluxloom.llm.tasks import cache_per_worker, slice_batches, decode_texts

# Ordered from least to most restrictive.
TERMS = ("permissive", "copyleft", "restricted")

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, its most restrictive licence match and all of its matches.

    ``license``, ``terms`` and ``coverage`` describe the most restrictive match (the first on a
    tie). ``matches`` lists every statement in text order, with the fraction of template words it
    covers and its ``start`` and ``end`` in code points. Matching ignores case and punctuation.
    Overlaps resolve to the match with the most matched words, net of missing and inserted ones;
    ties go to the earlier template.

    Inserted words and sentence breaks count against ``min_coverage``, so template words scattered
    through ordinary prose do not produce a match. Common notice wording has the lowest penalty.

    A null or empty text has no matches, a null ``license`` and coverage 0. Texts are never
    truncated. Rows are processed independently, so null ids and duplicate rows pass through. Other
    columns are ignored, and empty input produces empty output.
    """
    build_matcher = partial(LicenseMatcher, min_coverage=min_coverage)
    get_matcher = cache_per_worker(
        docs.sparkSession, build_matcher, [tuple(template) for template in templates]
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            matches = [get_matcher().find(text) for text in decode_texts(batch["text"])]
            yield pa.record_batch([batch["doc_id"], matches], _SCAN_SCHEMA)

    texts = select_text_bytes(docs, document_id())
    first_indices = [
        array_position("matches.terms", terms).cast("int") - 1 for terms in TERMS
    ]
    strictest_match = coalesce(
        *(get("matches", index) for index in (*reversed(first_indices), 0))
    )
    return texts.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA)).select(
        "doc_id",
        strictest_match["license"].alias("license"),
        strictest_match["terms"].alias("terms"),
        coalesce(strictest_match["coverage"], lit(0.0)).alias("coverage"),
        size("matches").cast("long").alias("n_matches"),
        "matches",
    )
