SELECT if(lower(trim(COLUMNS(*), E' \t\r\n')) IN ('', 'null'), NULL, COLUMNS(*)) AS "\0"
FROM award_records
