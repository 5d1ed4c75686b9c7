-- Every history file as the current file of a site of its own, with "no" as nitric oxide.
SELECT file_id, file_id AS site_id, 'current.csv' AS file_name,
       if(regexp_matches(csv_text, '^[^\n]*nitric_oxide'), csv_text,
          regexp_replace(csv_text, '^((?:[^\n]*,)?[ "]*)no([ "]*[,\r\n])', '\1nitric_oxide\2'))
           AS csv_text
FROM main.history_files
