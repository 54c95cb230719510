-- The silver order lines with their arrival and month.
-- uses: typed_lines
SELECT * EXCLUDE (reasons) FROM typed_lines WHERE len(reasons) = 0
