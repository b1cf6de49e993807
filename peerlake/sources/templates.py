"""An extract defined by two Spark SQL templates, so teams can customise it without code changes.

Both templates reference the eight source tables by their stored names.

* The course template takes ``:months`` and ``:as_of`` and returns a course ID and a name.
* The comments template reads those courses from ``selected_courses (course_id, course)`` and
  returns the 13 warehouse columns in order. An optional 14th column replaces ``criterion_id`` as
  an export sort key: the comment's own criterion ID, which is set even if the criterion is missing.

Result columns are matched by position. A template may also use one ``{}`` placeholder, which
expands to the months in the first template and to the ``IN (...)`` contents in the second.
"""

from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from peerlake.errors import PreflightError
from peerlake.functions.times import time_literal
from peerlake.operators.extract import with_row_counts
from peerlake.operators.rows import filter_by_courses
from peerlake.operators.window import CourseWindow
from peerlake.schemas import LONG, SOURCE_SCHEMAS, WAREHOUSE
from peerlake.sources.review_data import Sources
from peerlake.workspace import Workspace

DEFAULT_FOLDER = resources.files(__package__) / "default_templates"
COURSE_TEMPLATE = "courses_in_window.sql"
COMMENTS_TEMPLATE = "comments_of_courses.sql"

_SORTABLE_SCHEMA = StructType(list(WAREHOUSE.schema)).add("own_criterion_id", LONG)


class SqlTemplates:
    """Loads the two SQL templates, failing before any Spark job runs if either is missing."""

    def __init__(
        self,
        folder: str | Traversable = DEFAULT_FOLDER,
        course_template: str = COURSE_TEMPLATE,
        comments_template: str = COMMENTS_TEMPLATE,
    ):
        folder = Path(folder) if isinstance(folder, str) else folder
        if not folder.is_dir():
            raise PreflightError(f"query folder {folder} is missing")
        paths = [folder / name for name in (course_template, comments_template)]
        errors = [f"template {path} is missing" for path in paths if not path.is_file()]
        if errors:
            raise PreflightError("; ".join(errors))
        courses_sql, comments_sql = (
            path.read_text(encoding="utf-8").rstrip("; \n") for path in paths
        )
        self.courses = courses_sql
        self.comments = comments_sql


class TemplateExtractor:
    """Runs ``SqlTemplates`` instead of the built-in extract, without collecting course IDs."""

    def __init__(self, sources: Sources, templates: SqlTemplates):
        self.sources, self.templates = sources, templates

    def courses(self, window: CourseWindow) -> DataFrame:
        query = self.templates.courses.replace("{}", str(window.months))
        result_df = self._run(
            query, {"months": window.months, "as_of": time_literal(window.as_of)}
        )
        courses_df = result_df.toDF("course_id", "course").filter(
            "course_id IS NOT NULL"
        )
        return courses_df.groupBy("course_id").agg(F.max("course").alias("course"))

    def rows(self, courses_df: DataFrame) -> DataFrame:
        return self._sortable_rows(courses_df).select(*WAREHOUSE.columns)

    def _sortable_rows(self, courses_df: DataFrame) -> DataFrame:
        query = self.templates.comments.replace(
            "{}", "SELECT course_id FROM selected_courses"
        )
        result_df = self._run(
            query, {}, selected_courses=courses_df.select("course_id", "course")
        )
        if len(result_df.columns) == len(WAREHOUSE.columns):
            result_df = result_df.toDF(*WAREHOUSE.columns).select("*", "criterion_id")
        return result_df.toDF(*_SORTABLE_SCHEMA.names).to(_SORTABLE_SCHEMA)

    def counted(self, courses_df: DataFrame) -> DataFrame:
        counts_df = (
            self.rows(courses_df)
            .groupBy("course_id")
            .agg(count("*").alias("comment_count"))
        )
        return with_row_counts(courses_df, counts_df)

    def comments(self, courses_df: DataFrame, workspace: Workspace) -> DataFrame:
        # A template may return extra courses; only the selected ones should be stored.
        return filter_by_courses(
            self._sortable_rows(courses_df), courses_df
        ).withColumn("copies", lit(1))

    def _run(self, query: str, params: dict, **extra_tables: DataFrame) -> DataFrame:
        """Run the query with its tables bound as CTEs, leaving the session's temp views unchanged."""
        tables = {
            name: self.sources.table(name)
            for name in SOURCE_SCHEMAS
            if name in query.lower()
        }
        tables |= extra_tables
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        spark = self.sources.courses.sparkSession
        return spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", params or None, **tables
        )
