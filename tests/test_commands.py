"""Single stages from the command line."""

from __future__ import annotations

from sitepulse import commands, jobs


def test_missing_input_is_named_and_nothing_written(spark, sf0001, scratch_dir, capsys):
    status, report = commands.run_command(spark, "gold", sf0001, f"{scratch_dir}/root")
    assert (status, report) == (1, None)
    assert f"{scratch_dir}/root/silver/versions" in capsys.readouterr().err


def test_command_replaces_its_outputs_on_changed_input(spark, sf0001, odd, scratch_dir):
    jobs.stage_commands(spark, odd, scratch_dir)
    again = {r.stage: r for r in jobs.stage_commands(spark, sf0001, scratch_dir).collect()}
    fresh = {r.stage: r for r in jobs.stage_commands(spark, sf0001).collect()}
    assert again == fresh
