-- uses: filing_memberships as memberships, components
SELECT rptownercik, component AS group_id, component_size AS group_size FROM components
