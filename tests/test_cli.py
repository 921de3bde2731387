"""End-to-end CLI test, from raw file ingestion to search."""

import pyarrow.parquet as pq
import pytest

from paperlake import cli
from tests.rows import make_snapshot_line

# Synthetic feed response.
RESPONSE_TEMPLATE = """<feed xmlns:p="urn:example:preprint"><entry>
    <id>http://preprints.example/abs/{paper_id}v2</id><title>Grasping with a robot arm</title>
    <published>2026-03-02T10:00:00Z</published><updated>2026-03-04T10:00:00Z</updated>
    <p:doi>10.0000/example</p:doi>{primary}<category term="cs.RO"/>
</entry></feed>"""


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_job(command: str, status: int = 0) -> str:
        arguments = f"{command} --warehouse @warehouse".replace(
            "@", f"{tmp_path}/"
        ).split()
        assert cli.main(arguments) == status
        return "".join(capsys.readouterr().out.split())

    return run_job


def test_end_to_end_from_ingestion_to_search(run, tmp_path):
    lines = [
        make_snapshot_line("2201.00001", title="Image segmentation"),
        make_snapshot_line("other", categories="math.OC"),
    ]
    (tmp_path / "snapshot.json").write_text("\n".join(lines))
    (tmp_path / "taxonomy.csv").write_text(
        "category_id,group,name,description\ncs.CV,cs,Vision,\ncs.RO,cs,Robots,"
    )
    (tmp_path / "tasks.csv").write_text("title\nImage Segmentation\nRobot Grasping")
    (tmp_path / "feed").mkdir()
    primary_category_xml = '<p:primary_category term="cs.RO"/>'
    (tmp_path / "feed/1.xml").write_text(
        RESPONSE_TEMPLATE.format(paper_id="2603.00001", primary=primary_category_xml)
    )
    feed_args = "--feed @feed --feed-format xml --feed-prefix p"

    run(
        "backfill --snapshot @snapshot.json --taxonomy @taxonomy.csv --period 2022-01:2022-12"
    )
    assert "|cs.CV|202201|1|skipped|" in run("land-snapshot --snapshot @snapshot.json")
    run(f"refresh {feed_args} --taxonomy @taxonomy.csv --run-date 2026-03-15")
    assert run("test").count("True") == 13
    dashboard_output = run("dashboard --first 2022-01-01 --last 2026-12-31")
    assert "|2|0.0|0.5|" in dashboard_output and "|2026|Robots|1|" in dashboard_output

    assert run("enrich --keywords @tasks.csv --keyword-count 1") == "Enriched2papers."
    top_hit = run("search ROBOT --count 1")
    assert "2603.00001" in top_hit and "2201.00001" not in top_hit
    assert (
        run("search ROBOT --results @results") == ""
        and len(pq.read_table(tmp_path / "results/hits")) == 2
    )
    assert "|paper_keywords|score|FLOAT|NULLABLE|2|" in run("profile")

    (tmp_path / "feed/2.xml").write_text(
        RESPONSE_TEMPLATE.format(paper_id="2603.00002", primary="")
    )
    (tmp_path / "feed/3.xml").write_text("<feed>cut off on purpose")
    run(f"stream lake {feed_args} --checkpoint @progress")
    assert pq.read_table(tmp_path / "warehouse/broken_responses")[
        "body"
    ].to_pylist() == ["<feed>cut off on purpose"]
    assert run("load --period 2026-03") == "Merged2papers."
    run("marts --taxonomy @taxonomy.csv")
    assert run("test", status=1).count("False") == 3
