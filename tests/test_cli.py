import json
import os

import pytest

from cardsieve.cli import main
from cardsieve.commands import TRACKED_OUTPUTS


@pytest.mark.parametrize("job", TRACKED_OUTPUTS)
def test_track_command_runs_each_job(awkward_data, store, tmp_path, capsys, job):
    store.scored.append(awkward_data.scored, "existing")
    tables = {
        "--files": "change_messages",
        "--model": "forest_nodes",
        "--history": "history_train",
    }
    input_args = [
        arg
        for flag, table in tables.items()
        for arg in (flag, awkward_data.path(table))
    ]
    main(
        [
            "track",
            job,
            "--store",
            store.root,
            "--progress",
            str(tmp_path / "progress"),
            *input_args,
        ]
    )
    table_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert len(table_lines) > 10
