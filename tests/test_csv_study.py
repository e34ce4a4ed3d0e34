"""Test the generic CSV formula study against pandas and NumPy. The CSV without an ID column is synthetic."""

import numpy as np
import pandas as pd
import pytest

from tallyfit.cli import main
from tallyfit.models.design import FitError
from tallyfit.models.linear import LinearModel
from tallyfit.plans import csv_study, deliveries_sql
from tallyfit.sources.csv_lines import read_lines
from tests import brute_force
from tests.helpers import assert_same_rows, query
from tests.test_csv import split_by_hand


def reference_cleaned_rows(data_dir, source):
    schema_pdf = query(
        data_dir,
        f"FROM ({deliveries_sql.CSV_TYPE_INFERENCE}) WHERE source_name = '{source}' ORDER BY 2",
    )
    lines_pdf = query(data_dir, f"FROM {source} WHERE line_no <> 1")
    fields = lines_pdf.line_text.map(split_by_hand)
    is_valid = fields.map(lambda values: len(values or ()) == len(schema_pdf))
    pdf = pd.DataFrame(
        fields[is_valid].tolist(), lines_pdf.line_id[is_valid], schema_pdf.column_name
    )
    for name, dtype in zip(schema_pdf.column_name, schema_pdf.inferred_type):
        if dtype == "string":
            pdf[name] = pdf[name].fillna(
                brute_force.get_levels_by_frequency(pdf[name])[0]
            )
        else:
            values = pdf[name].astype(float)
            q1, q3 = values.quantile([0.25, 0.75])
            inliers = values.where(
                values.between(2 * q1 - q3 - 1e-9, 2 * q3 - q1 + 1e-9)
            )
            pdf[name] = inliers.fillna(inliers.quantile(0.5, interpolation="lower"))
    return pdf, brute_force.is_training(lines_pdf.line_text[is_valid]).to_numpy()


def test_formula_study_matches_reference_for_both_sources(spark, data_root, out):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for source, label, *excluded_columns in (
        ("housing_csv", "medv", "tract_id", "dis", "tax"),
        ("auction_csv", "price", "auctionid", "bid", "bidder"),
    ):
        pdf, is_train = reference_cleaned_rows(data_dir, source)
        predictors_pdf = pdf.drop(columns=[label, *excluded_columns])
        levels = {
            name: brute_force.get_levels_by_frequency(pdf[name][is_train])
            for name in predictors_pdf.select_dtypes(object)
        }
        matrix = brute_force.design_matrix(
            pdf, predictors_pdf.select_dtypes(float), levels
        )
        predictions = (
            matrix[~is_train]
            @ brute_force.fit_least_squares(
                matrix[is_train], pdf[label][is_train]
            ).coefficients
        )
        scored = {
            "source_name": source,
            "line_id": predictions.index,
            "label": pdf[label][~is_train],
            "y": predictions,
        }
        expected.append(pd.DataFrame(scored))
    assert_same_rows(
        csv_study.csv_formula_study(spark, data_dir, out.path),
        pd.concat(expected),
        rel=1e-8,
    )
    assert set((out / "auction_csv").finished("*")) == {
        "delivery",
        "columns",
        "cleaned",
        "scored",
        "metrics",
    }


def test_train_test_split_without_id_is_independent_of_partitioning(
    spark, tmp_path, out, configure, capsys
):
    rng = np.random.default_rng(0)
    path = tmp_path / "sheet.csv"
    input_pdf = pd.DataFrame(
        rng.uniform(size=(300, 7)).round(2), columns=[*"abcdef", "unit price"]
    )
    input_pdf["kind"] = rng.choice(["flat", "house"], 300)
    input_pdf["label"] = (
        1 + 10 * input_pdf["unit price"] + (input_pdf.kind == "house")
    ).round(2)
    path.write_text(input_pdf.to_csv(index=False) + "cut,short\n")

    main(["study", "label ~ .", "--input", str(path), "--output", out.path])
    assert "1 of 301 data lines were quarantined" in capsys.readouterr().out
    assert out.read("metrics").first().r_squared == pytest.approx(1)
    assert LinearModel.load(out / "model").solution.coefficients[7] == pytest.approx(10)
    profile_df = (
        out.read("columns")
        .where("column_no > 7")
        .select("data_type", "n_missing", "maximum")
    )
    assert_same_rows(
        profile_df, [("string", 0, None), ("double", 0, input_pdf.label.max())]
    )

    configure("spark.sql.files.maxPartitionBytes", "3000")
    rerun_df = csv_study.run_formula_study(
        read_lines(spark, str(path)), "label ~ .", out / "again"
    )
    assert_same_rows(rerun_df, out.read("scored"))
    with pytest.raises(FitError, match="cannot be the label"):
        csv_study.run_formula_study(
            read_lines(spark, str(path)), "kind ~ .", out / "text"
        )
