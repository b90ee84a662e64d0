SELECT DISTINCT probe, probeset AS target FROM ({{routes}}) WHERE probeset IS NOT NULL
