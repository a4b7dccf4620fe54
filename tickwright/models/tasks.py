"""The two forecasting tasks and their evaluation metrics."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Task:
    name: str
    label: str
    metrics: tuple[str, ...]
    deciding_metric: str
    higher_is_better: bool

    def loss(self, score):
        """Convert the model selection metric (a number or Column) to a loss, where lower is better."""
        return -score if self.higher_is_better else score


DIRECTION = Task(
    name="next_day_direction",
    label="target",
    metrics=("accuracy", "precision", "recall", "f1_score"),
    deciding_metric="f1_score",
    higher_is_better=True,
)
RETURN = Task(
    name="next_day_return",
    label="next_day_return",
    metrics=("mae", "mse", "rmse", "r2_score", "directional_accuracy"),
    deciding_metric="rmse",
    higher_is_better=False,
)
TASKS = (DIRECTION, RETURN)
