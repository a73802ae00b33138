import pytest

from chainkpi import cli
from tests.support import (
    at,
    write_input_file,
    make_message_rows,
    make_response_rows,
    collect_rows,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_end_to_end_from_csv_and_api_responses_to_view(spark, tmp_path):
    base_dir = str(tmp_path)
    warehouse_dir = str(tmp_path / "warehouse")
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "settings.csv").write_text(
        "setting,setting_value\r\naggregation_delay,60\r\n"
    )
    (tmp_path / "csv" / "topics.csv").write_text("header\n\nRAW_G_PRICE_VOLA,600,,,,")
    bodies = [
        {"result": {"market:kraken:btcusdt": price, "market:huobi:btcusdt": 9}}
        for price in (1, 3)
    ]
    write_input_file(tmp_path, "api_responses", make_response_rows("markets", bodies))
    write_input_file(tmp_path, "lookup_lines", [])

    cli.main(["bootstrap", warehouse_dir, f"{base_dir}/csv"])
    cli.main(
        ["run", "fetch_exchange_prices", base_dir, "--outbox", f"{base_dir}/outbox"]
    )
    cli.main(["fetch", base_dir, f"{base_dir}/outbox", f"{base_dir}/state", "--once"])
    cli.main(
        [
            "process",
            warehouse_dir,
            f"{base_dir}/checkpoint",
            "--source",
            f"{base_dir}/outbox",
            "--once",
        ]
    )
    cli.main(["compact", warehouse_dir, "--as-of", "2024-01-31"])
    compacted_files = set(tmp_path.glob("warehouse/kpi_*/*/*.parquet"))
    cli.main(["compact", warehouse_dir])
    assert set(tmp_path.glob("warehouse/kpi_*/*/*.parquet")) == compacted_files
    cli.main(
        [
            "sql",
            warehouse_dir,
            "SELECT * FROM KPI_G_PRICE_DIFF_LATEST",
            "--output",
            f"{base_dir}/result",
        ]
    )
    assert collect_rows(spark.read.parquet(f"{base_dir}/result")) == [
        (at(0), "BTC", 2.0, 9.0, 5.5)
    ]


def test_send_resumes_from_checkpoint(tmp_path, monkeypatch):
    sent = []
    monkeypatch.setattr(
        cli,
        "publish_kafka",
        lambda messages, servers: sent.extend(collect_rows(messages, "payload")),
    )
    for offset, payload in enumerate(["first", "second"]):
        write_input_file(
            tmp_path, "topic_messages", make_message_rows("T", [payload], offset)
        )
        cli.main(
            [
                "send",
                f"{tmp_path}/topic_messages.parquet",
                f"{tmp_path}/checkpoint",
                "nowhere",
                "--once",
            ]
        )
    assert sent == [("first",), ("second",)]


def test_list_prints_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.discover_jobs()
    )


def test_run_rejects_unsupported_job_option():
    with pytest.raises(SystemExit, match="takes no outbox"):
        cli.main(["run", "price_spread", "data", "--outbox", "out"])
