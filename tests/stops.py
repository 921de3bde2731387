"""Fault injection helpers that reproduce the on-disk state left by a crash during a write."""

from dataclasses import replace
from pathlib import Path

from paperlake.sources.partitions import PartitionedDirectory
from tests.rows import Stop

FAILURE_POINTS = ["after the append", "in the middle of the swap", "after the swap"]


def inject_write_failure(monkeypatch, failure_point: str, path: str) -> None:
    """Patch writes to the directory ``path`` to raise ``Stop`` when they reach ``failure_point``."""
    original_save = PartitionedDirectory._save

    def save_and_fail(directory, df, mode, **options):
        is_dynamic_overwrite = (
            directory.path == path
            and options.get("partitionOverwriteMode") == "dynamic"
        )
        if is_dynamic_overwrite and failure_point == "in the middle of the swap":
            staging_dir = Path(path, ".staged")
            original_save(replace(directory, path=str(staging_dir)), df, "append")
            first_file = min(staging_dir.rglob("part-*"))
            directory.write_empty(str(first_file.parent.relative_to(staging_dir)))
            job_id = first_file.name.split("-", 2)[2].partition(".")[0]
            staging_dir.rename(f"{path}/.spark-staging-{job_id}")
        else:
            original_save(directory, df, mode, **options)
        if is_dynamic_overwrite or (
            directory.path == path and failure_point == "after the append"
        ):
            raise Stop

    monkeypatch.setattr(PartitionedDirectory, "_save", save_and_fail)


def list_hidden_data_files(path: str) -> list[Path]:
    return list(Path(path).glob("[._]*/**/part-*"))
