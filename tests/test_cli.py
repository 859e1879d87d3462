from placeweave.cli import main
from tests.builders import rows


def test_query_command_prints_result(spark, data_dir, capsys):
    main(["query", data_dir, "cell_gini"])
    assert "gini" in capsys.readouterr().out
