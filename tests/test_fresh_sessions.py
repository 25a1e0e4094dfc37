"""Catalog jobs rerun in a fresh session (new process, empty in-memory catalog) leave the same rows."""

import os
import subprocess
import sys
import textwrap

from compare import tables

SCRIPT = textwrap.dedent("""
    import sys
    from tillroll.session import build_session
    from tillroll.plans import catalog
    from tillroll.sources.files import read_table_file
    tables, location, warehouse = sys.argv[1:4]
    spark = build_session("fresh-session-check", master="local[2]", log_level="ERROR",
                          conf={"spark.sql.warehouse.dir": warehouse, "spark.ui.showConsoleProgress": "false"})
    cats = read_table_file(spark, tables, "retail_categories")
    replica = catalog.replicate_categories(cats, location=location).count()
    names = catalog.category_names_table(cats).count()
    parted = catalog.partition_categories(cats).count()
    kinds = {t.name: t.tableType for db in spark.catalog.listDatabases() for t in spark.catalog.listTables(db.name) if not t.isTemporary}
    partitions = [c.name for t in kinds if "part" in t for c in spark.catalog.listColumns(t) if c.isPartition]
    assert set(kinds.values()) == {"MANAGED"} and len(kinds) == 3, kinds
    assert partitions == ["category_department_id"], partitions
    print(replica, names, parted, cats.count())
    spark.stop()
""")


def run_once(folder: str) -> list[int]:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run([sys.executable, "-c", SCRIPT, tables("sf0.001"), f"{folder}/db", f"{folder}/warehouse"],
                          capture_output=True, text=True, env=env, timeout=600, check=True)
    return [int(v) for v in done.stdout.strip().splitlines()[-1].split()]


def test_catalog_jobs_twice_in_fresh_sessions(scratch):
    first = run_once(scratch)
    second = run_once(scratch)
    assert first == second
    assert first[:3] == [first[3]] * 3


SUBMIT = textwrap.dedent("""
    import sys
    from tillroll.session import build_session
    from tillroll.sinks.catalog import create_database
    from tillroll.sources.files import read_table_file
    from tillroll.jobs.accounts_by_state import main
    tables, base, staged = sys.argv[1:4]
    spark = build_session("accounts-by-state", master="local[2]", log_level="ERROR",
                          conf={"spark.ui.showConsoleProgress": "false"})
    read_table_file(spark, tables, "accounts").write.mode("overwrite").parquet(staged)
    create_database(spark, "shop")
    spark.catalog.createTable("shop.accounts", path=staged, source="parquet")
    sys.exit(main(["CA", "--base", base]))
""")


def test_account_export_application_end_to_end(spark, scratch):
    from pyspark.sql import functions as F
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run([sys.executable, "-c", SUBMIT, tables("sf0.001"), f"{scratch}/out", f"{scratch}/staged"],
                          capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    expected = spark.read.parquet(f"{tables('sf0.001')}/accounts.parquet").where(F.col("state") == "CA").count()
    assert spark.read.parquet(f"{scratch}/out/CA").count() == expected
    assert os.listdir(f"{scratch}/out") == ["CA"]
