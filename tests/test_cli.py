"""Command-line entry: argument checks and a whole journey run over text files.

Log rows here are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest

from clicktrail.cli import build_parser, main


def test_window_must_not_be_negative():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["journey", "b", "w", "d", "a", "out", "-1", "2"])


def test_window_needs_both_bounds(spark):
    with pytest.raises(SystemExit):
        main(["journey", "b", "w", "d", "a", "out", "1"])


def test_diff_from_the_command_line(spark, scratch, capsys):
    line = "\t".join(["t", "ip", "slot", "v", "ad"] + ["x"] * 11 + ["r", "c"])
    for name, lines in (("old.txt", [line, line]), ("new.txt", [line])):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    main(["diff", os.path.join(scratch, "old.txt"), os.path.join(scratch, "new.txt"),
          os.path.join(scratch, "o"), os.path.join(scratch, "n")])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts == {"old_rows": 2, "new_rows": 1, "union_rows": 1, "common_rows": 1, "old_only_rows": 0, "new_only_rows": 0}
    assert not os.path.exists(os.path.join(scratch, "o"))
