"""CSV lines are cleaned consistently whether or not parsing them requires a regular expression."""

from tidewatt.sources.deliveries import parse_csv_files
from tidewatt.sources.workspace import Scratch


def test_bom_and_carriage_return_are_stripped_only_at_line_boundaries(
    spark, tmp_path, capsys
):
    # Synthetic values; the last two are deliberately malformed.
    raw_values = ["1.5", "1.5\r", " 1.5 ", '"1.5"\r', "1.5\r\r", "\ufeff1.5"]
    lines = [
        "\ufeffDate,Wind\r",
        "\ufeff\r",
        *(f"2020-01-01,{value}" for value in raw_values),
    ]
    (tmp_path / "days.csv").write_bytes("\n".join(lines).encode())
    with Scratch(spark) as scratch:
        parsed = parse_csv_files(
            str(tmp_path), {"obs_date": "date", "wind": "double"}, {}, scratch
        )
        assert (
            parsed.select("wind", "reason").collect()
            == [(1.5, None)] * 4 + [(None, "invalid number")] * 2
        )
        parsed.explain()
    assert "regexp_replace(value" not in capsys.readouterr().out
