"""Ready-to-run jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
Parquet tables (``form_posts``, ``accept_bodies``, ``temp_files``,
``applications``, ``place_lookups``, ``page_views``, ``industry_codes``,
``form_fields``) and returns a DataFrame. Jobs that produce files (snapshots,
blob tables, quarantine, exports) write them to a fresh folder under the
session's work folder (``spark.formfold.work.dir``, else beside
``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formfold.functions.times import utc_wall
from formfold.operators import accept as acc
from formfold.operators import cleanse, steps
from formfold.operators.addresses import verify_addresses as _verify_addresses
from formfold.operators.applicants import recover_applicants
from formfold.operators.demand import funding_demand as _funding_demand
from formfold.operators.dimensions import industry_taxonomy as _taxonomy
from formfold.operators.dimensions import match_industries as _match
from formfold.operators.drop_off import step_drop_off as _step_drop_off
from formfold.operators.duplicates import duplicate_applications as _duplicates
from formfold.operators.history import application_history as _history
from formfold.operators.history import edits_after_acceptance as _edits
from formfold.operators.identity import clean_keys as _clean_keys
from formfold.operators.identity import resolve_submission_ids as _resolve
from formfold.operators.leads import score_leads as _score_leads
from formfold.operators.merge import (
    classify_patches as _classify,
)
from formfold.operators.merge import (
    conform_applications as _conform,
)
from formfold.operators.merge import (
    merge_applications,
    merge_rows,
)
from formfold.operators.merge import (
    upsert_applications as _upsert,
)
from formfold.operators.merge import (
    violation_summary as _violation_summary,
)
from formfold.operators.orphans import orphaned_files as _orphans
from formfold.operators.patches import fold_patches as _fold
from formfold.operators.projection import project_form_fields as _project
from formfold.operators.projection import route_submissions as _route
from formfold.operators.queue_changes import pending_changes as _pending_changes
from formfold.operators.queue_changes import write_by_day
from formfold.operators.sessions import sessionize
from formfold.operators.signatures import extract_signatures as _extract_signatures
from formfold.operators.uploads import attach_upload_urls as _attach
from formfold.operators.uploads import collect_upload_urls as _collect
from formfold.operators.uploads import storage_report as _storage_report
from formfold.operators.uploads import store_uploads as _store
from formfold.plans.accept import run_accept_batch, run_export_pending
from formfold.plans.archive import add_to_archive, archived_files, document_contents
from formfold.plans.daily import run_daily_intake
from formfold.plans.intake import Intake, blob_rows, prepare_intake, run_intake_batch
from formfold.plans.intake import quarantine_form_posts as _quarantine
from formfold.schema import APPLICATION_NAMES, DEFAULT_BASE_URL
from formfold.sources.accept_requests import read_accept_requests as _read_requests
from formfold.sources.applications import ensure_applications_table as _ensure
from formfold.sources.form_posts import SUBMISSION_COLUMNS, dropped_forms, posted_values, read_form_posts as _read_posts
from formfold.sources.form_posts import submissions as _submissions
from formfold.sources.storage import materialize, new_run_dir, write_snapshot
from formfold.sources.tables import Tables, table_path
from formfold.streaming.events import add_success_events, daily_counts, event_table, stream_success_events


def _intake(spark: SparkSession, tables_dir: str) -> Intake:
    t = Tables(spark, tables_dir)
    return prepare_intake(t.form_posts, t.temp_files, t.form_fields, DEFAULT_BASE_URL)


def _patches_to_merge(t: Tables) -> DataFrame:
    return prepare_intake(t.form_posts, t.temp_files, t.form_fields, DEFAULT_BASE_URL, stage=True, copies=True).patches


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merge_applications(t.applications, _patches_to_merge(t))


def _staged_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patches, written once for jobs that read them several times."""
    return materialize(_intake(spark, tables_dir).patches, "patches")


def _merged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged table for jobs that need no ids of new applications."""
    t = Tables(spark, tables_dir)
    return merge_rows(t.applications, _patches_to_merge(t))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_requests(Tables(spark, tables_dir).accept_bodies)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Reading posts and keys ------------------------------------------------------

def read_form_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One submission per distinct post, with the field bag from wherever the form plugin left it."""
    return _read_posts(Tables(spark, tables_dir).form_posts, keep_files=False).select(*SUBMISSION_COLUMNS)


def filter_known_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts of the six application forms; dropped posts are written as a side output."""
    posts = Tables(spark, tables_dir).form_posts
    out = new_run_dir(spark, "filter_known_forms")
    dropped_forms(posts).write.mode("overwrite").parquet(os.path.join(out, "dropped"))
    return _submissions(posts, keep_files=False).select("seq", "form_name")


def clean_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted and cookie keys of every distinct post, sanitised."""
    return _clean_keys(_read_posts(Tables(spark, tables_dir).form_posts, keep_files=False))


def resolve_submission_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application key of each post of a known form, and where it came from."""
    subs = _resolve(_submissions(Tables(spark, tables_dir).form_posts, keep_files=False))
    return subs.select("seq", "submission_id", "key_source")


def project_form_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known-form post's bag restricted to its form's allow-list."""
    t = Tables(spark, tables_dir)
    return _project(_submissions(t.form_posts, keep_files=False), t.form_fields).select(
        "seq", "form_name", "fields"
    )


def route_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next application step of each known-form post."""
    subs = _submissions(Tables(spark, tables_dir).form_posts, keep_files=False)
    return _route(subs).select("seq", "form_name", "next_step", "redirect_path")


def success_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The browser's form-success analytics events, added to an event table."""
    out = new_run_dir(spark, "success_events")
    add_success_events(Tables(spark, tables_dir).form_posts, out, batch_id=0)
    return event_table(spark, out).select("seq", "event_ts", "event", "form_label", "page_path")


def daily_form_successes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form-success events and their browsers per day and form, kept current by
    the streaming job after all form posts present have been processed."""
    out = new_run_dir(spark, "daily_form_successes")
    posts = table_path(tables_dir, "form_posts")
    stream_success_events(spark, posts, out, os.path.join(out, "checkpoint")).awaitTermination()
    return daily_counts(spark, out)


def sessionize_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour browser keys for posts that brought no key of their own."""
    subs = _submissions(Tables(spark, tables_dir).form_posts, keep_files=False)
    posted = F.col("posted_id")
    no_key = subs.where(posted.isNull() | (posted == "") | (posted == "0")).select("seq", "ts", "browser_id")
    sessions = sessionize(no_key, "browser_id", "ts", "seq")
    key = F.sha2(
        F.concat_ws("/", F.lit("formfold/session"), F.coalesce("browser_id", F.lit("")),
                    F.col("session_start_id").cast("string")),
        256,
    )
    return sessions.select("seq", "browser_id", "session_no", "session_start", key.alias("session_key"))


# Uploads and signatures -------------------------------------------------------

def flatten_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file attached to a known-form post, one row per file."""
    return _intake(spark, tables_dir).files.select(
        "seq", "field", "idx", "layout", "name", "tmp_name", "error", "size", "multi_error_set"
    )


def admit_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the server keeps each file, and the first reason when it does not."""
    return _intake(spark, tables_dir).checked_files.select("seq", "field", "idx", "admitted", "reject_reason")


def name_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored name and public URL of each admitted file."""
    return _intake(spark, tables_dir).stored_files.select(
        "seq", "field", "idx", "submission_id", "ext", "stored_name", "url"
    )


def store_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of admitted files in a blob table, plus a manifest without bytes."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "store_uploads")
    stored = _store(_intake(spark, tables_dir).stored_files, t.temp_files).drop("submission_id")
    blobs = _write(stored, os.path.join(out, "blobs"))
    blobs.drop("content").write.mode("overwrite").parquet(os.path.join(out, "manifest"))
    return blobs


def extract_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signature data URIs decoded into blobs, with the value swapped for the file URL."""
    subs = _intake(spark, tables_dir).signed_posts
    out = new_run_dir(spark, "extract_signatures")
    sigs = _write(_extract_signatures(subs, DEFAULT_BASE_URL), os.path.join(out, "signatures"))
    sigs.where(F.col("content").isNotNull()).select("seq", "value", "content").write.mode("overwrite").parquet(
        os.path.join(out, "blobs")
    )
    return sigs.select("seq", "submission_id", "image_type", "content", "value")


def attach_upload_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-file fields whose posted value is replaced by the stored file's URL."""
    return _attach(_intake(spark, tables_dir).stored_files)


def collect_upload_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs of each multi-file field in index order, any posted value first."""
    return _collect(_intake(spark, tables_dir).stored_files)


def archive_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct document and signature once, with the files, applications and URLs that hold it."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "archive_documents")
    intake = prepare_intake(t.form_posts, t.temp_files, t.form_fields, DEFAULT_BASE_URL)
    add_to_archive(blob_rows(intake, t.temp_files), out, batch_id=0)
    return document_contents(archived_files(spark, out))


def upload_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files kept and skipped, by form, field and reason, with their bytes."""
    checked = _intake(spark, tables_dir).checked_files
    return (
        checked.withColumn("reason", F.coalesce("reject_reason", F.lit("admitted")))
        .groupBy("form_name", "field", "reason")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"),
        )
    )


def upload_storage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes stored per form, field and day, to size blob storage
    and spot unusually large uploads."""
    return _storage_report(_intake(spark, tables_dir).stored_files, Tables(spark, tables_dir).temp_files)


def statement_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank-statement posts against the number of statements the browser asks for."""
    return steps.statement_coverage(_submissions(Tables(spark, tables_dir).form_posts))


def statement_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly statement slots each bank-statement post asks for."""
    return steps.statement_months(_submissions(Tables(spark, tables_dir).form_posts, keep_files=False))


def check_required_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity and voided-check posts the browser would refuse for lacking a file."""
    return steps.check_required_documents(_submissions(Tables(spark, tables_dir).form_posts))


# Patches, merge and audit -------------------------------------------------------

def build_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns each post writes, after file and signature URLs are swapped in."""
    return _intake(spark, tables_dir).patches


def fold_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and column, the value written last."""
    return _fold(_intake(spark, tables_dir).patches)


def classify_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each patch inserts a new application or updates one."""
    return _classify(_intake(spark, tables_dir).patches, Tables(spark, tables_dir).applications)


def upsert_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application table after all patches, written as a new snapshot with its violations."""
    merged = _merged(spark, tables_dir)
    out = new_run_dir(spark, "upsert_applications")
    _conform(merged).write.mode("overwrite").parquet(os.path.join(out, "violations"))
    path = write_snapshot(_upsert(merged), os.path.join(out, "applications"), 0)
    return spark.read.parquet(path)


def assign_application_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of newly inserted applications, growing in insert order."""
    return _merged(spark, tables_dir).where(~F.col("_existed")).select("submission_id", "insert_rank", "id")


def conform_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the merged table that do not fit their type or length, written to their own table."""
    violations = _conform(_merged_rows(spark, tables_dir))
    return _write(violations, os.path.join(new_run_dir(spark, "conform_applications"), "violations"))


def violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications with each kind of type or length violation."""
    return _violation_summary(_conform(_merged_rows(spark, tables_dir)))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return acc.mark_accepted(merge_applications(t.applications, _patches_to_merge(t), requests=_requests(spark, tables_dir)))


def _accepted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after all posts and accepts, for jobs that need no ids of new applications."""
    t = Tables(spark, tables_dir)
    return acc.mark_accepted(merge_rows(t.applications, _patches_to_merge(t), requests=_requests(spark, tables_dir)))


def audit_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each application was created and last changed, accepts included."""
    return _accepted(spark, tables_dir).select("submission_id", "created_at", "updated_at")


def application_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms each application key has written, and where it is sent next."""
    return steps.application_progress(_intake(spark, tables_dir).patches)


def application_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation week, how many applications reached each step, from the
    table as it stands after all posts."""
    merged = _merged_rows(spark, tables_dir)
    return steps.application_funnel(_upsert(merged), Tables(spark, tables_dir).form_fields)


def quarantine_form_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form-post rows that write nothing, with the first reason, written to their own table."""
    posts = Tables(spark, tables_dir).form_posts
    quarantined = _quarantine(posts, _intake(spark, tables_dir).patches)
    return _write(quarantined, os.path.join(new_run_dir(spark, "quarantine_form_posts"), "quarantine"))


def intake_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole submit job: new snapshot, blobs, violations and quarantine."""
    t = Tables(spark, tables_dir)
    return run_intake_batch(
        t.applications, t.form_posts, t.temp_files, t.form_fields, new_run_dir(spark, "intake_batch")
    )


def daily_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day's intake run did: posts, applications created and updated, late values left out."""
    t = Tables(spark, tables_dir)
    return run_daily_intake(
        t.applications, t.form_posts, t.temp_files, t.form_fields, new_run_dir(spark, "daily_intake")
    )


def application_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value an application has held, and from when to when."""
    return _history(Tables(spark, tables_dir).applications, _staged_patches(spark, tables_dir))


def edits_after_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of accepted applications that were changed afterwards, which the back office is not sent again."""
    apps = Tables(spark, tables_dir).applications
    return _edits(apps, _staged_patches(spark, tables_dir), _requests(spark, tables_dir))


def duplicate_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications of the same owner or business, after all posts."""
    return _duplicates(_upsert(_merged(spark, tables_dir)))


def recover_overwritten_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's own answers, where several people wrote into one application."""
    t = Tables(spark, tables_dir)
    browsers = t.form_posts.groupBy("seq").agg(F.first("browser_id").alias("browser_id"))
    return recover_applicants(t.applications, _intake(spark, tables_dir).patches.join(browsers, "seq"))


def funding_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications, acceptances and typical deposits by month, industry and state, with all subtotals."""
    return _funding_demand(_accepted_rows(spark, tables_dir))


def orphaned_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents and signatures that no application refers to after all posts."""
    t = Tables(spark, tables_dir)
    intake = prepare_intake(t.form_posts, t.temp_files, t.form_fields, DEFAULT_BASE_URL, stage=True, copies=True)
    files = blob_rows(intake, t.temp_files).select("kind", "seq", "field", "idx", "url", "n_bytes")
    table = merge_rows(t.applications, intake.patches)
    return _orphans(files, table, intake.patches).select("kind", "seq", "field", "idx", "url", "n_bytes", "reason")


# Accepting and exporting --------------------------------------------------------

def read_accept_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept request bodies parsed into cleaned key lists; rejected ones are recorded."""
    requests = _requests(spark, tables_dir)
    out = new_run_dir(spark, "read_accept_requests")
    requests.where(F.col("status_code") != 200).write.mode("overwrite").parquet(os.path.join(out, "rejected"))
    return requests


def accept_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status after all posts and accept requests, written as a new snapshot."""
    accepted = _accepted(spark, tables_dir)
    out = new_run_dir(spark, "accept_applications")
    path = write_snapshot(accepted.select(*APPLICATION_NAMES, "accepted_seq"), os.path.join(out, "applications"), 0)
    return spark.read.parquet(path).select("submission_id", "status", "accepted_seq")


def accept_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipt of each valid accept request."""
    merged = _merged(spark, tables_dir)
    requests = _requests(spark, tables_dir)
    return acc.accept_receipts(requests, acc.first_accepts(merged, requests)).drop("ts")


def accept_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole accept job over the given table: new snapshot and receipts."""
    t = Tables(spark, tables_dir)
    receipts = run_accept_batch(t.applications, t.accept_bodies, new_run_dir(spark, "accept_batch"))
    return receipts.select("seq", "status_code", "message", "updated_count")


def pending_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications of the given table not yet accepted."""
    return acc.pending_applications(Tables(spark, tables_dir).applications).select("id", "submission_id", "status")


def export_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending applications exported as JSON lines for the back office."""
    apps = Tables(spark, tables_dir).applications
    return run_export_pending(apps, os.path.join(new_run_dir(spark, "export_pending"), "export"))


def pending_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications waiting for review after all posts and accepts, with their latest values."""
    return acc.pending_applications(_accepted(spark, tables_dir)).select(*APPLICATION_NAMES)


def _latest(activity: DataFrame) -> Column:
    """The latest ``ts`` as UTC wall time; one number through the driver."""
    latest_us = activity.agg(F.max(F.unix_micros("ts"))).first()[0]
    return utc_wall(F.timestamp_micros(F.lit(latest_us).cast("bigint")))


# Pending rows idle this long are due for a follow-up.
STALE_AFTER_HOURS = 7 * 24


def stale_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending applications (after all posts and accepts) whose last change
    is at least a week before the latest post or accept request in the
    inputs. The as-of time comes from the data, never the clock, so reruns
    agree; it is one number through the driver."""
    t = Tables(spark, tables_dir)
    as_of = _latest(t.form_posts.select("ts").unionByName(t.accept_bodies.select("ts")))
    return acc.stale_pending(_accepted(spark, tables_dir), as_of, STALE_AFTER_HOURS)


def score_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each unfinished pending application is to be finished, so that sales can call the best first."""
    return _score_leads(_accepted_rows(spark, tables_dir), _latest(Tables(spark, tables_dir).form_posts))


def pending_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in the queue of pending applications on each day, written with one folder per day."""
    apps = Tables(spark, tables_dir).applications
    changes = _pending_changes(apps, _staged_patches(spark, tables_dir), _requests(spark, tables_dir))
    return write_by_day(changes, os.path.join(new_run_dir(spark, "pending_changes"), "changes"))


def review_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many applications came in, were accepted and were still
    waiting, to plan the back office's work."""
    t = Tables(spark, tables_dir)
    merged = _merged_rows(spark, tables_dir)
    firsts = acc.first_accepts(merged, _requests(spark, tables_dir))
    return acc.review_backlog(merged, firsts, t.form_posts.select("ts").unionByName(t.accept_bodies.select("ts")))


def ensure_applications_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application table in its full 56-column form."""
    return _ensure(spark, table_path(tables_dir, "applications"))


# Cleansing and enrichment ---------------------------------------------------------

def _values(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    return posted_values(Tables(spark, tables_dir).form_posts, *fields)


def standardize_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted phone numbers masked, with a ten-digit check."""
    return cleanse.standardize_phones(_values(spark, tables_dir, *cleanse.PHONE_FIELDS))


def standardize_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted ZIP codes cut to five digits."""
    return cleanse.standardize_zips(_values(spark, tables_dir, *cleanse.ZIP_FIELDS))


def standardize_eins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted employer ids masked."""
    return cleanse.standardize_eins(_values(spark, tables_dir, "business_ein"))


def standardize_ssns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted social security numbers masked and checked."""
    return cleanse.standardize_ssns(_values(spark, tables_dir, "owner_ssn"))


def standardize_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed birth dates masked, as ISO text, and checked."""
    return cleanse.standardize_birth_dates(_values(spark, tables_dir, "owner_birth1"))


def standardize_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed business start months masked, as first-of-month text, and checked."""
    return cleanse.standardize_start_dates(_values(spark, tables_dir, "ownership_start_date1"))


def validate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email, phone and terms checks of every basic post."""
    return cleanse.validate_contacts(_values(spark, tables_dir, "basic_email", "basic_phone_number"))


def extract_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address parts read from address-autocomplete results."""
    return cleanse.extract_addresses(Tables(spark, tables_dir).place_lookups)


def verify_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each business and owner address was picked from the address lookup, edited afterwards or typed."""
    return _verify_addresses(_intake(spark, tables_dir).patches, Tables(spark, tables_dir).place_lookups)


def audit_conditional_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which conditional business fields apply to each application, and which hold a value."""
    return cleanse.audit_conditional_fields(Tables(spark, tables_dir).applications)


def industry_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each industry parent's sub-industries in form order."""
    return _taxonomy(Tables(spark, tables_dir).industry_codes)


def match_industries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each application's industry choice checked against the taxonomy."""
    t = Tables(spark, tables_dir)
    return _match(t.applications, t.industry_codes).select("submission_id", "options", "industry_ok")


def cleanse_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing checks of stored applications; clean and quarantined rows go to separate tables."""
    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "cleanse_applications")
    checks = _write(cleanse.application_checks(t.applications, t.industry_codes), os.path.join(out, "checks"))
    failing = checks.select("submission_id").distinct()
    t.applications.join(failing, "submission_id", "left_anti").write.mode("overwrite").parquet(
        os.path.join(out, "clean")
    )
    t.applications.join(failing, "submission_id", "left_semi").write.mode("overwrite").parquet(
        os.path.join(out, "quarantined")
    )
    return checks


def resolve_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application step each step-page view shows."""
    return steps.resolve_steps(Tables(spark, tables_dir).page_views).select("view_id", "browser_id", "ts", "step")


def step_drop_off(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step page, how many views led to its form being sent, and how soon."""
    t = Tables(spark, tables_dir)
    return _step_drop_off(steps.resolve_steps(t.page_views), t.form_posts)


def session_step_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 24-hour browser visit: views and the distinct steps seen, in order."""
    views = steps.resolve_steps(Tables(spark, tables_dir).page_views).select("view_id", "browser_id", "ts", "step")
    sessions = sessionize(views, "browser_id", "ts", "view_id")
    session_key = ["browser_id", "session_no", "session_start", "session_start_id"]
    per_step = sessions.groupBy(*session_key, "step").agg(
        F.min(F.struct("ts", "view_id")).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    return (
        per_step.groupBy(*session_key)
        .agg(
            F.array_sort(F.collect_list(F.struct("_first", "step"))).alias("_steps"),
            F.sum("_n").alias("n_views"),
        )
        .select(
            "browser_id", "session_no", "session_start", F.col("n_views").cast("bigint").alias("n_views"),
            F.transform("_steps", lambda s: s["step"]).alias("steps"),
        )
    )


# Streaming -----------------------------------------------------------------------

def stream_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application table kept current by the streaming job, after all
    form posts and accept bodies present have been processed."""
    from formfold.streaming.applications import stream_applications as _start

    t = Tables(spark, tables_dir)
    out = new_run_dir(spark, "stream_applications")
    query, state = _start(
        spark, t.applications, table_path(tables_dir, "form_posts"), table_path(tables_dir, "accept_bodies"),
        t.temp_files, t.form_fields, os.path.join(out, "state"), os.path.join(out, "checkpoint"),
    )
    query.awaitTermination()
    return state.current()


def sessionize_submissions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser-key sessions computed by the streaming job over the form posts present."""
    from formfold.streaming.sessions import resolved_sessions, sessionize_stream

    out = new_run_dir(spark, "sessionize_submissions_stream")
    query = sessionize_stream(spark, table_path(tables_dir, "form_posts"), os.path.join(out, "sessions"),
                              os.path.join(out, "checkpoint"))
    query.awaitTermination()
    return resolved_sessions(spark, os.path.join(out, "sessions"))
