"""Build the full warehouse and run all of its data quality checks.

Layers are built in order, and each model is checked as soon as it is built. A model is skipped if an
upstream model was skipped or failed an error-severity check. Unaffected branches are still built,
but the marts are only published together, and only if nothing failed.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from tallyhawk.errors import SchemaMismatchError
from tallyhawk.plans.suite import LAYERS, Layer, Model
from tallyhawk.quality.gate import AUDIT_FOLDER, CheckResult, Severity, run_checks
from tallyhawk.session import map_concurrently
from tallyhawk.sources.tables import Store
from tallyhawk.warehouse.models import MARTS, Warehouse

BUILT = "built"
PASSED = "passed"
WARNED = "warned"
FAILED = "failed"
SKIPPED = "skipped"

STEP_RESULT_SCHEMA = "layer string, model string, check_name string, severity string, status string, violations bigint, cause string"


class StepResult(NamedTuple):
    """The result of building a model or, if ``check_name`` is set, of one of its checks."""

    layer: str
    model: str
    check_name: str | None
    severity: str | None
    status: str
    violations: int | None = None
    cause: str | None = None


@dataclass(frozen=True)
class Suite:
    """The models and checks in a build. Checks listed in ``only_warn`` are non-blocking."""

    layers: Sequence[Layer] = LAYERS
    only_warn: Collection[str] = ()


@dataclass(frozen=True)
class BuildResult:
    steps: list[StepResult]

    @property
    def blocked_by(self) -> list[str]:
        return sorted(
            step.check_name or step.model
            for step in self.steps
            if step.status == FAILED
        )

    @property
    def skipped(self) -> int:
        return sum(step.status == SKIPPED for step in self.steps)

    @property
    def published(self) -> bool:
        return not self.blocked_by


def build_warehouse(
    warehouse: Warehouse,
    suite: Suite = Suite(),
    audit: Store | None = None,
    is_parsed: bool = False,
) -> BuildResult:
    """Build and check every model whose upstream models succeeded, and publish the marts if nothing failed.

    Set ``is_parsed`` if the caller has already run ``parse_once`` for the columns to be materialised.
    """
    audit = audit or warehouse.store.folder(AUDIT_FOLDER)
    if not is_parsed:
        warehouse.parse_once()
    result = BuildResult([])
    for layer in suite.layers:
        failed_or_skipped = {
            step.model for step in result.steps if step.status in (FAILED, SKIPPED)
        }
        build_model = partial(
            _build_model, warehouse, audit, layer, failed_or_skipped, suite.only_warn
        )
        for model_steps in map_concurrently(warehouse.spark, build_model, layer.models):
            result.steps.extend(model_steps)
    if result.published:
        warehouse.publish()
    return result


def _build_model(
    warehouse: Warehouse,
    audit: Store,
    layer: Layer,
    unsound: set[str],
    only_warn: Collection[str],
    model: Model,
) -> list[StepResult]:
    make_step = partial(StepResult, layer.name, model.name)
    checks = [
        replace(check, severity=Severity.WARN) if check.name in only_warn else check
        for check in model.checks
    ]

    def make_aborted_steps(status: str, cause: str) -> list[StepResult]:
        skipped_checks = (
            make_step(check.name, check.severity, SKIPPED, cause=cause)
            for check in checks
        )
        return [make_step(None, None, status, cause=cause), *skipped_checks]

    if blockers := sorted(unsound.intersection(model.reads)):
        return make_aborted_steps(SKIPPED, ", ".join(blockers))
    try:
        warehouse.declared(model.name)
    except SchemaMismatchError as exc:
        return make_aborted_steps(FAILED, str(exc))
    if model.name in MARTS:
        warehouse.keep(model.name)
    elif layer.is_stored:
        warehouse.save(model.name)
    results = run_checks(checks, warehouse, audit)
    check_steps = (
        make_step(
            result.check_name,
            result.severity,
            _get_check_status(result),
            result.violations,
        )
        for result in results
    )
    return [make_step(None, None, BUILT), *check_steps]


def _get_check_status(result: CheckResult) -> str:
    if result.passed:
        return PASSED
    return FAILED if result.blocks else WARNED
