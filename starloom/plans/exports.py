"""Load a batch folder with one export per source, using a mapping of target name to file name."""

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.csv_loads import load_csv_by_header
from starloom.plans.documents import replace_collections
from starloom.plans.file_inspection import file_manifest
from starloom.session import run_concurrently
from starloom.sources.files import list_files, select_files
from starloom.storage import folders
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse


def load_exports(
    warehouse: Warehouse, folder: str, files: Mapping[str, str]
) -> DataFrame:
    """Overwrite a collection from each mapped JSON array in ``folder``, and a string-typed table from each CSV.

    Files may be of any size. Collections and tables not in ``files`` are unchanged. A file that is missing,
    mapped twice or in an unsupported format raises ``ValueError`` before any write. Returns the manifest of
    the whole folder, with the ``target`` that each file was loaded into.
    """
    spark = warehouse.spark
    targets = {
        folders.qualify_path(spark, f"{folder}/{file}"): name
        for name, file in files.items()
    }
    valid_paths = [
        path
        for path in targets
        if path.endswith((".json", ".csv")) and folders.is_file(spark, path)
    ]
    if invalid_targets := files.keys() - {targets[path] for path in valid_paths}:
        raise ValueError(
            f"no JSON or CSV file of their own in {folder} for: {', '.join(sorted(invalid_targets))}"
        )

    target_map = F.create_map(*map(F.lit, chain.from_iterable(targets.items()))).cast(
        "map<string,string>"
    )
    listing = list_files(spark, folder)
    target = target_map[F.col("file_path")]
    exports = listing.withColumn("folder", target).dropna(subset="folder")
    csv_tasks = (
        partial(
            load_csv_by_header,
            warehouse,
            TableSpec(name),
            select_files(exports, ".csv", name),
            infer_types=False,
        )
        for name, file in files.items()
        if file.endswith(".csv")
    )
    run_concurrently(
        spark,
        partial(replace_collections, warehouse, select_files(exports, ".json")),
        *csv_tasks,
    )
    return file_manifest(listing).withColumn("target", target)
