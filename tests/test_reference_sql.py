"""Every query with reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import pytest

from tablelearn.plans import evaluation, images, points, survival
from tests.conftest import data_dir
from tests.helpers import duck, same_rows

CASES = [
    ("image_validation_counts", images.image_validation_counts, images.IMAGE_VALIDATION_COUNTS_SQL, False),
    ("image_quarantine", images.image_quarantine, images.IMAGE_QUARANTINE_SQL, False),
    ("clean_images", images.clean_images, images.CLEAN_IMAGES_SQL, False),
    ("image_upsert", images.image_upsert, images.IMAGE_UPSERT_SQL, False),
    ("image_versions", images.image_versions, images.IMAGE_VERSIONS_SQL, False),
    ("image_row_counts", images.image_row_counts, images.IMAGE_ROW_COUNTS_SQL, False),
    ("sample_rows", images.sample_rows, images.SAMPLE_ROWS_SQL, False),
    ("image_preview", images.image_preview, images.IMAGE_PREVIEW_SQL, True),
    ("assemble_features", images.assemble_features, images.ASSEMBLE_FEATURES_SQL, False),
    ("binarize_features", images.binarize_features, images.BINARIZE_FEATURES_SQL, False),
    ("label_vocabulary", images.training_vocabulary, images.LABEL_VOCABULARY_SQL, False),
    ("index_labels", images.index_test_labels, images.INDEX_LABELS_SQL, False),
    ("decode_labels", images.decode_test_labels, images.DECODE_LABELS_SQL, False),
    ("label_pairs", evaluation.label_pairs, evaluation.LABEL_PAIRS_SQL, False),
    ("correct_predictions", evaluation.correct_predictions, evaluation.CORRECT_PREDICTIONS_SQL, False),
    ("accuracy_scored", evaluation.accuracy_scored, evaluation.ACCURACY_SCORED_SQL, False),
    ("accuracy_input", evaluation.accuracy_input, evaluation.ACCURACY_INPUT_SQL, False),
    ("evaluation_report", evaluation.evaluation_report, evaluation.EVALUATION_REPORT_SQL, False),
    ("confusion_long", evaluation.confusion_long, evaluation.CONFUSION_LONG_SQL, False),
    ("confusion_matrix", evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL, True),
    ("writer_accuracy", evaluation.writer_accuracy, evaluation.WRITER_ACCURACY_SQL, False),
    ("accuracy_interval", evaluation.accuracy_interval, evaluation.ACCURACY_INTERVAL_SQL, False),
    ("writer_balanced_sample", images.writer_balanced_sample, images.WRITER_BALANCED_SAMPLE_SQL, False),
    ("relabel_pairs", images.relabel_pairs, images.RELABEL_PAIRS_SQL, False),
    ("point_parse", points.point_parse, points.POINT_PARSE_SQL, False),
    ("point_rejects", points.point_rejects, points.POINT_REJECTS_SQL, False),
    ("point_preview", points.point_preview, points.POINT_PREVIEW_SQL, True),
    ("survival_table", survival.survival_table, survival.SURVIVAL_TABLE_SQL, False),
    ("survival_rejects", survival.survival_rejects, survival.SURVIVAL_REJECTS_SQL, False),
    ("survival_curve", survival.survival_curve, survival.SURVIVAL_CURVE_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder_name, name, query, sql, ordered):
    folder = data_dir(folder_name)
    same_rows(query(spark, folder), duck(folder), sql, ordered)
