-- Each owner of memberships (rptownercik, shared) with the least owner that can be reached through shared values.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.rptownercik AS here, b.rptownercik AS there FROM memberships a JOIN memberships b USING (shared)
), labels(rptownercik, component) USING KEY (rptownercik) AS (
    SELECT DISTINCT rptownercik, rptownercik FROM memberships
    UNION ALL
    SELECT there, min(changed.component)
    FROM labels changed
    JOIN links ON here = changed.rptownercik
    JOIN recurring.labels known ON known.rptownercik = there AND changed.component < known.component
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
