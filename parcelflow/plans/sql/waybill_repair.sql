-- Each scanned text that is no order's waybill, compared with every order. DuckDB's own edit distance counts bytes,
-- so it only narrows the pairs down.
-- uses: scan_ingest
WITH misread AS (
    SELECT awb, count(*) AS scans
    FROM (SELECT resi AS awb FROM hub_scans UNION ALL SELECT awb FROM scan_ingest) ANTI JOIN parcel_orders USING (awb)
    WHERE awb <> ''
    GROUP BY awb
), forms AS (
    SELECT *, upper(regexp_replace(awb, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS form
    FROM (FROM misread UNION ALL SELECT awb, NULL FROM parcel_orders)
), near AS (
    SELECT s.awb AS scanned_awb, o.awb, (s.form <> o.form)::INT AS edits
    FROM (FROM forms WHERE scans IS NOT NULL) s
    JOIN (FROM forms WHERE scans IS NULL) o ON levenshtein(s.form, o.form) <= 4
    WHERE list_bool_or([
        s.form[:n] = o.form[:n]
        AND (s.form[n + 2:] IN (o.form[n + 1:], o.form[n + 2:]) OR s.form[n + 1:] = o.form[n + 2:])
        FOR n IN range(length(s.form) + 1)])
    QUALIFY edits = min(edits) OVER (PARTITION BY s.awb)
)
SELECT m.awb AS scanned_awb, scans, edits, count(n.awb) AS candidates,
       CASE candidates WHEN 0 THEN 'unknown' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS outcome,
       if(candidates = 1, min(n.awb), NULL) AS awb
FROM misread m LEFT JOIN near n ON n.scanned_awb = m.awb
GROUP BY m.awb, scans, edits
