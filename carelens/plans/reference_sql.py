"""SQL statements that state, for DuckDB over the same tables, what a query returns.

Each ``<name>.sql`` file, kept beside the code of its query, describes the query of that name
with the tables registered as views under their own names. They are
independent restatements used to check the Spark jobs, not part of them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# Statements kept beside the operator modules they describe.
_FOLDERS = (_HERE, _HERE.parent / "operators", _HERE.parent / "streaming")

# Streaming jobs whose final table, once every line has arrived, is a batch query's result.
STREAM_EQUIVALENTS = {
    "observation_stream_labs": "lab_pivot_raw",
    "condition_stream_text": "condition_rollup",
    "embedding_stream_validation": "embedding_validation",
    "patient_features_stream_refresh": "patient_feature_build",
    "embedding_stream_alerts": "all_alert_scores",
}

# Statements that describe a query's rows but leave out a column no statement can state:
# the alerts' run time, or the vectors of an encoder.
WITHOUT_RUN_TIME = {"patient_alerts": "alert_scores", "all_patient_alerts": "all_alert_scores",
                    "patient_alerts_excluding_self": "other_patient_alert_scores",
                    "patient_embeddings_export": "embedding_export_rows"}


def sql_for(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def all_queries() -> dict[str, str]:
    """Statements by query name (run-time-free variants and run-time queries excluded)."""
    skip = set(WITHOUT_RUN_TIME.values())
    out = {name: sql_for(name) for name in available() if name not in skip}
    out.update({name: sql_for(batch) for name, batch in STREAM_EQUIVALENTS.items() if batch not in skip})
    return out


def checks() -> dict[str, str]:
    """Every (query name, statement) pair, run-time columns aside, for tests."""
    out = all_queries()
    out.update({name: sql_for(stmt) for name, stmt in WITHOUT_RUN_TIME.items()})
    out["embedding_stream_alerts"] = sql_for("all_alert_scores")
    return out
