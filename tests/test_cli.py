"""Command-line name checks happen before any session or write."""

from __future__ import annotations

from polarity.cli import main


def test_unknown_family_exits_with_status_2(capsys):
    assert main(["tune", "bayes", "/nowhere/data", "/nowhere/store"]) == 2
    assert "unknown family" in capsys.readouterr().err


def test_unknown_model_exits_with_status_2(capsys):
    assert main(["evaluate", "/nowhere/data", "/nowhere/store", "--models", "logreg", "knn"]) == 2
    assert "unknown model" in capsys.readouterr().err
    assert main(["compact", "/nowhere/log", "/nowhere/out", "tree"]) == 2
