SELECT if(COLUMNS(*) = '', NULL, COLUMNS(*)) AS "\0" FROM award_records
