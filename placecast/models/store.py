"""Save linear and MLlib models with their feature names, and load them in other jobs."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import SparkSession

from placecast.models.linear import LinearModel
from placecast.models.regressors import VECTOR_COLUMN, FittedModel
from placecast.sources import folders

AnyModel = LinearModel | FittedModel


def save_model(spark: SparkSession, model: AnyModel, model_dir: str) -> None:
    """Save ``model`` under ``model_dir``, overwriting any existing model.

    The ``model`` subdirectory is a standard Spark ML pipeline that selects features by name and adds ``prediction``
    without requiring this package. A linear model is saved as a SQL stage, plus a Parquet table of its ``terms``.
    """
    path = f"{model_dir}/model"
    is_linear = isinstance(model, LinearModel)
    # The linear stage predicts null for a missing feature, whereas a tree would silently return a prediction.
    handle_invalid = "keep" if is_linear else "error"
    stages = [
        VectorAssembler(
            inputCols=list(model.features),
            outputCol=VECTOR_COLUMN,
            handleInvalid=handle_invalid,
        )
    ]
    if is_linear:
        stages.append(
            SQLTransformer(
                statement=f"SELECT *, {model.prediction_sql()} AS prediction FROM __THIS__"
            )
        )
    elif model.regressor is not None:
        stages.append(model.regressor)
    PipelineModel(stages).write().overwrite().save(path)
    if is_linear:
        model.to_table(spark).write.parquet(f"{path}/terms")


def load_model(spark: SparkSession, model_dir: str) -> AnyModel:
    """Load the model that ``save_model`` wrote under ``model_dir``."""
    path = f"{model_dir}/model"
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"No model has been saved in {model_dir}")
    if folders.exists(spark, f"{path}/terms"):
        return LinearModel.from_table(spark.read.parquet(f"{path}/terms"))
    assembler, *model_stages = PipelineModel.load(path).stages
    return FittedModel(
        assembler.getInputCols(), model_stages[0] if model_stages else None
    )


def regressor_path(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the last pipeline stage written by ``save_model``."""
    stages_dir = f"{model_dir}/model/stages"
    return f"{stages_dir}/{folders.list_dir(spark, stages_dir)[-1]}"
