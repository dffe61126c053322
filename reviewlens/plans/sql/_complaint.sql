coalesce(rating <= 3, false) AND coalesce(contains(lower(txt), 'slow') OR contains(lower(txt), 'loading')
    OR contains(lower(txt), 'transfer') OR contains(lower(txt), 'takes time') OR contains(lower(txt), 'delay'), false)
