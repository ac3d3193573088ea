"""Entry points for running audits, routing findings and generating reports."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import RUN_DATE
from tallyhouse.functions.periods import Period
from tallyhouse.operators.frames import union_with_label, union_all
from tallyhouse.operators.sizing import checkpoint
from tallyhouse.plans.health import audits, evidence, findings, history, reports
from tallyhouse.plans.health.audits import CostLimits
from tallyhouse.plans.quality.profiles import source_profile
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder, resolve_target
from tallyhouse.sources.readers import read_bank_sources, read_source, read_sources
from tallyhouse.sources.schemas import ACCESS_SOURCES, USAGE_SOURCES
from tallyhouse.sources.tables import StoredTable

AUDITS = ("data_quality", "cost", "access")
_PROFILE = "source_profile"


def _findings_table(spark: SparkSession, target: str | None, audit: str) -> StoredTable:
    return StoredTable(spark, target, f"{audit}_findings")


def data_quality_audit(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Audit the raw sources and column catalog, and store each defect as a severity-rated finding.

    The source profile is also stored as evidence for the report.
    """
    target = resolve_target(spark, target)
    catalog = read_source(spark, source, "column_catalog")
    profile = source_profile(read_bank_sources(spark, source), run_date)
    findings_df = audits.quality_findings(
        StoredTable(spark, target, _PROFILE).replace(profile), catalog
    )
    return _findings_table(spark, target, "data_quality").replace(findings_df)


def cost_audit(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
    days: int = 30,
    limits: CostLimits = CostLimits(),
) -> DataFrame:
    """Audit the usage logs and store findings for slow queries, high credit usage and idle days."""
    usage_logs = read_sources(spark, source, *USAGE_SOURCES)
    findings_df = audits.cost_findings(*usage_logs, Period(run_date, days), limits)
    return _findings_table(spark, target, "cost").replace(findings_df)


def access_audit(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Audit roles and grants, and store findings for risky ownership and broad or unused roles."""
    findings_df = audits.access_findings(*read_sources(spark, source, *ACCESS_SOURCES))
    return _findings_table(spark, target, "access").replace(findings_df)


def _audit_steps(
    spark: SparkSession, source: str, target: str, run_date: date
) -> dict[str, Callable[[], DataFrame]]:
    dated_jobs = (
        partial(job, run_date=run_date) for job in (data_quality_audit, cost_audit)
    )
    jobs = (*dated_jobs, access_audit)
    return {
        audit: partial(job, spark, source, target=target)
        for audit, job in zip(AUDITS, jobs)
    }


def health_check_routing(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
    route_only: bool = False,
) -> DataFrame:
    """Run the three audits and write a routing log of their findings. No notifications are sent.

    ``route_only`` resumes an interrupted run by skipping the audits and routing the findings
    already stored under the target. The log is overwritten, so reruns never duplicate entries.
    """
    target = resolve_target(spark, target)
    if not route_only:
        run_concurrently(spark, _audit_steps(spark, source, target, run_date))
    findings_by_audit = {
        audit: _findings_table(spark, target, audit).read() for audit in AUDITS
    }
    routed = findings.route_findings(union_with_label("audit", findings_by_audit))
    return StoredTable(spark, target, "routing_log").replace(routed)


def routing_summary(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
    route_only: bool = False,
) -> DataFrame:
    """Run the health check, and count its findings by destination, severity and channel."""
    routing_log = health_check_routing(
        spark, source, target=target, run_date=run_date, route_only=route_only
    )
    return findings.summarise_routes(routing_log)


def health_check_reports(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the three audits and write a Markdown report for each, with a score and recommendations.

    The reports are stored as a table and as files under ``<target>/reports/<date>-<version>``,
    each with an appendix listing all of its findings.
    """
    target = resolve_target(spark, target)
    table = StoredTable(spark, target, "health_reports")
    version_dir = f"reports/{run_date}-{table.version + 1}"
    folder = Folder(spark, f"{target}/{version_dir}")
    steps = _audit_steps(spark, source, target, run_date)

    def run_audit_with_evidence(audit: str) -> tuple[DataFrame, list[reports.Section]]:
        if audit == "data_quality":
            findings_df = steps[audit]()
            profile = StoredTable(spark, target, _PROFILE).read()
            return findings_df, evidence.quality_sections(profile, run_date)
        section_builder = (
            evidence.cost_sections if audit == "cost" else evidence.access_sections
        )
        build_sections = partial(section_builder, spark, source, run_date)
        results = run_concurrently(
            spark, {"found": steps[audit], "sections": build_sections}
        )
        return results["found"], results["sections"]

    def generate_report(audit: str) -> DataFrame:
        title = f"{audit.replace('_', ' ').capitalize()} report, {run_date}"
        # Number each attempt, since an interrupted run may have left an appendix for this version.
        attempt = (
            sum(name.startswith(f"{audit}-findings") for name in folder.entries()) + 1
        )
        appendix_path = f"{version_dir}/{audit}-findings-{attempt}"
        findings_df, sections = run_audit_with_evidence(audit)
        write_steps = {
            "appendix": lambda: reports.write_appendix(
                findings_df, f"{target}/{appendix_path}"
            ),
            "report": lambda: checkpoint(
                reports.build_report(title, findings_df, sections, appendix_path)
            ).rows,
        }
        return run_concurrently(spark, write_steps)["report"]

    reports_by_audit = run_concurrently(
        spark, {audit: partial(generate_report, audit) for audit in AUDITS}
    )
    stored_reports = table.replace(union_with_label("audit", reports_by_audit))
    for audit, markdown in stored_reports.select("audit", "markdown").take(len(AUDITS)):
        folder.add_text(f"{audit}.md", f"{markdown}\n")
    return stored_reports


def finding_changes(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
    previous_date: date | None = None,
    reuse_previous: bool = False,
) -> DataFrame:
    """Compare two health checks, and store which findings are new, resolved or still open.

    The current check uses the latest source data. The baseline uses the sources as of
    ``previous_date`` (30 days earlier by default); ``reuse_previous`` loads the stored check for
    that date instead. Each check is stored under its run date, leaving other dates unchanged.
    """
    target = resolve_target(spark, target)
    history_table = history.history_table(spark, target)
    baseline_date = previous_date or run_date - timedelta(days=30)
    stored_dates = history_table.progress.get("dates", [])
    if reuse_previous and str(baseline_date) not in stored_dates:
        raise FileNotFoundError(f"No check of {baseline_date} is stored under {target}")
    tables = {
        name: read_source(spark, source, name, load_time=not reuse_previous)
        for name in history.AUDITED_SOURCES
    }
    steps = {str(run_date): partial(history.check, tables, run_date)}
    if not reuse_previous:
        steps.setdefault(
            str(baseline_date),
            partial(
                history.check,
                history.sources_as_of(tables, baseline_date),
                baseline_date,
            ),
        )
    findings_df = union_all(run_concurrently(spark, steps).values())
    history_table.replace_slices(
        checkpoint(findings_df).rows, steps, {"dates": sorted({*stored_dates, *steps})}
    )
    changes = history.diff_findings(
        history_table.read([str(baseline_date)]), history_table.read([str(run_date)])
    )
    return StoredTable(spark, target, "finding_changes").replace(changes)
