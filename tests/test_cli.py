"""The command line drives fetch, load, summary and checks on one store."""

import json

from attemptflow.__main__ import run


def test_fetch_load_and_check(spark, tmp_path):
    mirror = tmp_path / "mirror" / "school" / "2026-03-02"
    mirror.mkdir(parents=True)
    # made-up API answer for one page of one week
    mirror.joinpath("0.json").write_text(json.dumps([
        {"lti_user_id": "u1", "passback_params": "{}", "is_correct": 1, "attempt_type": "submit",
         "created_at": "2026-03-03 10:00:00"},
        {"lti_user_id": "u2", "passback_params": "{}", "is_correct": None, "attempt_type": "run",
         "created_at": "2026-03-04 11:00:00", "client_ts": "x"}]))
    store = ["--database", "cli_store", "--location", str(tmp_path / "store")]
    url = f"file://{tmp_path}/mirror/{{client}}/{{start}}/{{page}}.json"
    assert run(store + ["fetch", "--url", url, "--weeks", "2026-03-02", "--client", "school"], spark) == 0
    exports = str(tmp_path / "exports")
    assert run(store + ["load", "--ds", "2026-03-08", "--export-root", exports], spark) == 1
    assert run(store + ["load-quarantine", "--ds", "2026-03-08", "--export-root", exports], spark) == 0
    assert [r.lti_user_id for r in spark.table("cli_store.raw_stats").collect()] == ["u1"]
    spark.createDataFrame(
        [("ready", 1, "raw_has_week",
          "SELECT 1 FROM raw_stats WHERE upload_period = CAST(:week_start AS DATE) LIMIT 1")],
        "check_set string, position int, check_name string, sql_text string",
    ).write.parquet(str(tmp_path / "checks"))
    checks = ["checks", "--checks", str(tmp_path / "checks"), "--set", "ready"]
    assert run(store + checks + ["--ds", "2026-03-08"], spark) == 0
    assert run(store + checks + ["--ds", "2026-03-15"], spark) == 1
    assert run(store + ["summary-refresh"], spark) == 0
    assert spark.table("cli_store.agg_stats").count() == 1
