WITH RECURSIVE links AS MATERIALIZED {{company_links}},
labels(company, label) USING KEY (company) AS (
    SELECT DISTINCT company, company FROM links
    UNION ALL
    SELECT l.partner, min(changed.label)
    FROM labels AS changed
    JOIN links AS l ON l.company = changed.company
    JOIN recurring.labels AS known ON known.company = l.partner
    WHERE changed.label < known.label
    GROUP BY l.partner
)
SELECT company, label AS group_name, count(*) OVER (PARTITION BY label) AS group_size FROM labels
