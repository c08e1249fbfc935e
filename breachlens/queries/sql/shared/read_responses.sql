-- Each distinct response with its outcome, its severity data and its age among its id's responses.
WITH parsed AS (
    SELECT *, ${json_object(body)} AS document FROM (SELECT DISTINCT * FROM nvd_responses)
), parts AS (
    SELECT
        *,
        document -> '$.vulnerabilities[0].cve' AS cve,
        cve ->> 'published' AS published,
        cve ->> 'lastModified' AS modified,
        cve -> '$.metrics.cvssMetricV31[0]' AS v31,
        cve -> '$.metrics.cvssMetricV30[0]' AS v30,
        cve -> '$.metrics.cvssMetricV2[0]' AS v2,
        (coalesce(v31, v30) ->> '$.cvssData.baseScore') IS NULL AND v2 IS NOT NULL AS uses_v2,
        if(uses_v2, v2, coalesce(v31, v30)) -> 'cvssData' AS chosen
    FROM parsed
)
SELECT
    response_id, cve_id, fetched_at, attempt, status,
    CASE
        WHEN status IS NULL OR status IN (429, 500, 502, 503, 504) THEN 'failed'
        WHEN status >= 400 THEN 'skipped'
        WHEN document IS NULL THEN 'failed'
        WHEN json_array_length(document, '$.vulnerabilities') > 0 THEN 'ok'
        ELSE 'skipped'
    END AS outcome,
    ${lenient_timestamp(published)} AS published_date,
    ${lenient_timestamp(modified)} AS last_modified,
    (chosen ->> 'baseScore')::DECIMAL(3, 1) AS cvss_base_score,
    coalesce(if(uses_v2, nullif(v2 ->> 'baseSeverity', ''), NULL), chosen ->> 'baseSeverity')
        AS cvss_severity,
    if(uses_v2, chosen ->> 'accessVector', chosen ->> 'attackVector') AS attack_vector,
    cve ->> '$.weaknesses[0].description[0].value' AS cwe_id,
    CASE WHEN uses_v2 THEN '2.0' WHEN v31 IS NOT NULL THEN '3.1' WHEN v30 IS NOT NULL THEN '3.0' END
        AS cvss_version,
    row_number() OVER (PARTITION BY cve_id ORDER BY fetched_at DESC, response_id DESC) AS age
FROM parts
