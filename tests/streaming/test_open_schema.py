from linegauge.streaming.open_schema import EvolvingSchemaTable


def test_schema_evolution_preserves_existing_values(spark, tmp_path, folder):
    table = EvolvingSchemaTable(spark, f"{folder}/raw")
    landing_dir = tmp_path / "landing"

    def write_and_ingest(file_name: str, *lines: str) -> None:
        landing_dir.mkdir(exist_ok=True)
        (landing_dir / file_name).write_text("\n".join(lines))
        table.ingest(str(landing_dir))

    assert table.field_figures().count() == 0
    # The truncated line is synthetic test data.
    huge_int = "1" + "0" * 30
    write_and_ingest(
        "a.json",
        f'{{"n": 1, "big": {huge_int}, "grows": {huge_int}, "mixed": [1], "n": 2}}',
        " ",
        '{"n": 5',
        '{"big": 3}',
    )
    assert dict(table.read().dtypes)["mixed"] == "array<string>"
    write_and_ingest(
        "b.json",
        '{"grows": 0.5, "mixed": "text", "N": true, "source_file": {"k": 1}, "a.b": null}',
    )
    table.ingest(str(landing_dir))

    columns = {field.name: f"`{field.column}`" for field in table.fields()}
    df = table.read().select(
        "source_file", *(columns[name] for name in ("n", "big", "grows", "mixed", "N"))
    )
    assert sorted(df.collect(), key=repr) == [
        ("a.json", 2, None, 1e30, "[1]", None),
        ("a.json", None, 3, None, None, None),
        ("a.json", None, None, None, None, None),
        ("b.json", None, None, 0.5, "text", True),
    ]
    field_stats = {row[:2]: row[2:] for row in table.field_figures().collect()}
    assert len(field_stats) == 2 * 7
    assert field_stats["a.json", "big"] == ("bigint", 3, 1, 3.0)
    assert field_stats["b.json", "source_file"] == ("struct", 1, 1, None)
    assert field_stats["a.json", "a.b"] == ("string", 3, 0, None)
