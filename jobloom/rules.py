"""Rule constants of the crawl heuristics.

Every list is ordered: the first entry that applies wins. They are plain
module-level defaults; operators take them as arguments where a caller may
want to change them.
"""

from __future__ import annotations

import datetime as _dt

# Stages a captured request can belong to.
STAGES = ("landing", "probe", "list", "detail", "detail_api")
METHODS = ("GET", "POST")

# Default reference date for date arithmetic (relative dates, ages).
DEFAULT_AS_OF = _dt.date(2026, 9, 30)
# Up to when the runs of a schedule see captures, in UTC; one more run sees all.
DEFAULT_RUN_ENDS = tuple(_dt.datetime(2026, 9, day) for day in (5, 9, 13))
# The state of the crawl from which a job table is first published, in UTC.
DEFAULT_PUBLISHED_AT = _dt.datetime(2026, 9, 13)

# Vendor token used in the names of landing-page configuration objects.
DEFAULT_VENDOR = "talenthub"

# Endpoint templates tried when probing a site, in default priority order:
# (template number, HTTP method, path at the site's origin).
ENDPOINT_TEMPLATES = (
    (1, "POST", "/services/JobSearch"),
    (2, "POST", "/careers/SearchJobs"),
    (3, "GET", "/api/jobs"),
    (4, "GET", "/api/v1/jobs"),
    (5, "POST", "/api/jobs/search"),
    (6, "GET", "/careers/api/jobs"),
)

# Page size sent with POST probes when no hint gives one.
PROBE_PAGE_SIZE = 10
# Page size of every listing request.
LIST_PAGE_SIZE = 50
# Longest page-numbered chain followed before giving up.
DEFAULT_MAX_PAGES = 1000

# Substrings that mark a key of a probe response as job-like.
JOB_INDICATORS = (
    "id", "title", "description", "location", "department", "jobs",
    "requisitions", "positions", "results", "items", "data", "postings",
)
# Deepest object level searched for job-like keys (top level is 0).
JOB_FIELD_MAX_DEPTH = 3

# Keys of a listing page that may hold the job array, in order.
JOB_ARRAY_KEYS = (
    "jobs", "requisitions", "positions", "results", "items", "data",
    "postings", "jobListings", "job_listings",
)

# Continuation signals of a listing page.
HAS_MORE_KEYS = ("hasMore", "has_more")
NEXT_PAGE_KEY = "nextPage"
TOTAL_PAGES_KEYS = ("totalPages", "total_pages")
CURSOR_KEYS = ("nextCursor", "next_cursor", "cursor", "continuationToken")

# Keys of a listing item used to find its detail page.
DETAIL_ID_KEYS = ("id", "jobId", "job_id", "requisitionId", "requisition_id", "positionId")
DETAIL_URL_KEYS = (
    "url", "jobUrl", "job_url", "detailUrl", "detail_url", "link", "href", "applicationUrl",
)
# Id-based detail URL patterns (ranks 1-10); the id is appended unencoded.
# The last three are also tried as JSON API calls (ranks 11-13).
DETAIL_PATTERNS = (
    "job/", "jobs/", "careers/", "position/", "requisition/", "job-detail/",
    "job-details/", "api/job/", "api/jobs/", "services/JobDetail?id=",
)
DETAIL_API_PATTERN_COUNT = 3

# Keys of a JSON detail document holding the description.
DESCRIPTION_KEYS = (
    "description", "fullDescription", "full_description", "jobDescription",
    "job_description", "details", "content", "body", "text",
)
# Keys of a JSON detail document holding the application URL (top level only).
APPLY_URL_KEYS = (
    "applyUrl", "apply_url", "applicationUrl", "application_url", "applyLink",
    "apply_link", "url", "link",
)

# Canonical field aliases, in priority order.
FIELD_ALIASES = {
    "job_id": ("id", "jobId", "job_id", "requisitionId", "requisition_id", "positionId",
               "position_id", "jobNumber", "job_number"),
    "title": ("title", "jobTitle", "job_title", "name", "position", "positionTitle",
              "position_title"),
    "description_html": ("full_description", "description", "fullDescription",
                         "jobDescription", "job_description", "details", "content",
                         "body", "text"),
    "location": ("location", "city", "cityState", "city_state", "address", "workLocation",
                 "work_location", "officeLocation", "office_location"),
    "date_raw": ("datePosted", "date_posted", "postedDate", "posted_date", "createdDate",
                 "created_date", "publishDate", "publish_date", "posted", "created", "date"),
    "apply_url": ("application_url", "applyUrl", "apply_url", "applicationUrl", "url",
                  "jobUrl", "job_url", "link", "href"),
}
# Keys whose URL gives a job's source site when none is listed.
SOURCE_SITE_URL_KEYS = ("url", "jobUrl", "apply_url", "application_url", "source_site")

# Canonical output columns of a job, in order.
CANONICAL_COLUMNS = (
    "source_site", "job_id", "title", "location", "apply_url", "description_html",
    "description_text", "date_posted",
)

# Relative-date units in days.
RELATIVE_UNITS = {"day": 1, "week": 7, "month": 30, "year": 365}

# Error text of a site without a detected endpoint.
NO_ENDPOINT_MESSAGE = "No endpoint detected"
