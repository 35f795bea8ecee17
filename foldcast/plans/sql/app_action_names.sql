-- What each event name of the two apps means.
SELECT * FROM (VALUES
    ('app_track_events', 'Selected another recipe while editing a box', 'ios change'),
    ('app_track_events', 'Tapped skip week button', 'ios skip'),
    ('app_track_events', 'Skipped a week from the Feed', 'ios skip'),
    ('app_track_events', 'Tapped the skip button in the feature tour', 'ios skip'),
    ('app_track_events', 'Unskipped a week from the Feed', 'ios unskip'),
    ('android_events', 'Tapped Swap in My Box on Upcoming Modify Box', 'android change'),
    ('android_events', 'Tapped "Skip Week" on Upcoming Home', 'android skip'),
    ('android_events', 'Tapped "Unskip Week" on Upcoming Home', 'android unskip')
) AS names(feed, event_name, meaning)
