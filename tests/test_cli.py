from quayside import Table
from quayside.cli import main
from quayside.plans import all_jobs
from tests.support.brute_force import TICKETS


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )


def test_run_writes_output(spark, made_up, tmp_path):
    main(["run", "unframe_payloads", made_up.folder, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        made_up["sensor_messages"]
    )


def test_ingest_accepts_paths_and_custom_decoder(spark, made_up, tmp_path, capsys):
    main(f"""ingest --log tickets {made_up.folder}/ticket_messages.parquet
        --settings {made_up.folder}/queue_configs.parquet
        --schemas {made_up.folder}/avro_schemas.parquet
        --output {tmp_path}/out --progress {tmp_path}/progress --drain
        --custom-decoder quayside.plans.catalog:decode_tickets""".split())
    records_df = Table(spark, f"{tmp_path}/out/records/custom").read()
    assert records_df.count() == sum(
        row["queue"] == "k.json" for row in made_up.records(TICKETS)
    )
    assert "k.json" in capsys.readouterr().out
