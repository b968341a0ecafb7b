-- The landing folder as a table of raw lines, so that no line is lost to a parser.
-- Without maxFileAge, a stream skips files written a week before the newest one it has seen.
CREATE TABLE IDENTIFIER(:landing) (raw_line STRING)
USING text
OPTIONS (recursiveFileLookup 'true', maxFileAge '36500d')
COMMENT 'The lines of the landed change files.'
LOCATION :source_path
