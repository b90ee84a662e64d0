SELECT * EXCLUDE (known) FROM ({{frozen_rows}}) WHERE NOT known
