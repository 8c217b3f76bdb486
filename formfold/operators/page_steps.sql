-- The step each step-page view shows: the query string if it names a step exactly, else the first step.
SELECT view_id, browser_id, ts,
  CASE WHEN q IN ('business-revenue-verification', 'business-revenue-verification1', 'business-info', 'owner-info',
                  'identity-verification', 'voided-check-verification', 'application', 'thank-you-lr')
       THEN q ELSE 'business-revenue-verification' END AS step
FROM (SELECT *, coalesce(regexp_extract(url, '\?([^#]*)', 1), '') AS q FROM page_views)
