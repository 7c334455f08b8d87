"""Detect each file's license from its text, falling back to the nearest license file up the folder tree."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    split,
    struct,
    when,
)

from reelmood.llm.license_matching import match_templates
from reelmood.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    COMMON_LICENSES,
    Template,
)
from reelmood.operators.joins import lookup_join
from reelmood.workspace import truncate_lineage

LICENSE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][a-z0-9-]+(?:\.[0-9]+)?)?(?:\.(?:txt|md|rst|lesser))?$"
UNRECOGNISED = "NOASSERTION"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Determine the license of each file. ``files`` has the columns ``doc_id``, ``path`` and ``text``.

    Returns one row per input row: ``doc_id``, ``path``, ``license``, ``similarity``, ``license_path`` (the file that
    declares the license) and ``origin``:

    * ``header``: a passage of the file matches a template. The highest similarity wins; ties go to the smaller SPDX id.
    * ``license_file``: the same, for a file named like LICENSE or COPYING. If no template matches, its license is
      ``NOASSERTION``, which still stops its folder from inheriting an ancestor's license.
    * ``inherited``: taken from the best-matching license file in the nearest folder, starting with the file's own.
    * ``none``: ``license``, ``similarity`` and ``license_path`` are null.

    Null text matches no template. A file without a path inherits no license; empty path segments are skipped. Rows with
    the same id and path are treated as one file and get the same result. Ids may be null. Other columns are ignored.
    """
    files = files.select(struct("doc_id", "path").alias("file"), "text")
    matches = match_templates(files, templates, min_similarity)
    best_matches = matches.groupBy("file").agg(
        F.min(_license_declaration(col("license"), col("similarity"))).alias("own")
    )
    is_license_file = col("file.path").rlike(LICENSE_FILE)
    unrecognised = when(
        is_license_file, _license_declaration(lit(UNRECOGNISED), lit(0.0))
    )
    file_licenses = truncate_lineage(
        lookup_join(files.select("file"), best_matches, "file", "left").select(
            "file",
            coalesce("own", unrecognised).alias("own"),
            _parent_folder(col("file.path")).alias("folder"),
        )
    )
    folder_licenses = (
        file_licenses.filter(is_license_file)
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.min("own").alias("above"))
    )
    origin = (
        when(is_license_file, "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("above").isNotNull(), "inherited")
        .otherwise("none")
    )
    resolved = lookup_join(
        file_licenses,
        _resolve_inherited_licenses(
            file_licenses.select("folder").distinct(), folder_licenses
        ),
        "folder",
        "left",
    )
    license_columns = [
        coalesce("own", "above")[name].alias(name)
        for name in ("license", "similarity", "license_path")
    ]
    return resolved.select("file.*", *license_columns, origin.alias("origin"))


def _license_declaration(spdx_id: Column, similarity: Column) -> Column:
    """Build a file's license declaration as a struct, ordered so that ``min`` selects the preferred one."""
    return struct(
        spdx_id.isin(ALL_RIGHTS_RESERVED, UNRECOGNISED).alias("grants_nothing"),
        (-similarity).alias("distance"),
        spdx_id.alias("license"),
        similarity.alias("similarity"),
        col("file.path").alias("license_path"),
    )


def _parent_folder(path: Column) -> Column:
    segments = array_remove(split(path, "/"), "")
    return F.slice(segments, 1, greatest(array_size(segments) - 1, lit(0)))


def _resolve_inherited_licenses(
    folders: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Return each folder's nearest license as ``above``. Using distinct folders avoids repeating the work per file."""
    depths = folders.withColumn(
        "depth", explode(sequence(lit(0), array_size("folder")))
    )
    ancestor_licenses = lookup_join(
        depths.withColumn("ancestor", F.slice("folder", 1, col("depth"))),
        folder_licenses,
        "ancestor",
    )
    return ancestor_licenses.groupBy("folder").agg(
        max_by("above", "depth").alias("above")
    )
