"""Failure injection for testing streaming checkpoint recovery."""

from pathlib import Path


def simulate_crash_before_commit(start_query, output):
    """Wrap start_query to run the query, delete its last checkpoint commit and restart, replaying the last batch."""

    def run_and_restart(*streams):
        start_query(*streams, output=output).awaitTermination()
        commits_dir = Path(output, "checkpoint", "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        return start_query(*streams, output=output)

    return run_and_restart
