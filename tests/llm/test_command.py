import pytest

from meterproof.llm.__main__ import main
from tests.llm.corpora import make_numbered_documents
from tests.support import collect_sorted_rows


def test_cli_prints_or_saves_query_result(spark, tmp_path, capsys):
    make_numbered_documents(
        spark, ["Released under the MIT License.", None]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    args = ["document_licences", "--source", str(tmp_path)]
    output_path = str(tmp_path / "saved")
    main(args)
    assert "permissive" in capsys.readouterr().out
    main([*args, "--save", output_path])
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "doc_id", "licence"
    ) == [(0, "MIT"), (1, None)]


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "Mix the sources to 150%" in capsys.readouterr().out
