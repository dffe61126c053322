coalesce(nullif(concat_ws(', ',
    CASE WHEN contains(lower(txt), 'login') OR contains(lower(txt), 'fingerprint') OR contains(lower(txt), 'password')
           OR contains(lower(txt), 'otp') OR contains(lower(txt), 'access') OR contains(lower(txt), 'username')
         THEN 'Account Access Issues' END,
    CASE WHEN contains(lower(txt), 'slow') OR contains(lower(txt), 'transfer') OR contains(lower(txt), 'fast')
           OR contains(lower(txt), 'loading') OR contains(lower(txt), 'takes time') OR contains(lower(txt), 'delay')
           OR contains(lower(txt), 'transaction')
         THEN 'Transaction Performance' END,
    CASE WHEN contains(lower(txt), 'ui') OR contains(lower(txt), 'interface') OR contains(lower(txt), 'design')
           OR contains(lower(txt), 'easy') OR contains(lower(txt), 'confusing') OR contains(lower(txt), 'complicated')
         THEN 'User Interface & Experience' END,
    CASE WHEN contains(lower(txt), 'crash') OR contains(lower(txt), 'bug') OR contains(lower(txt), 'error')
           OR contains(lower(txt), 'reliable') OR contains(lower(txt), 'stable') OR contains(lower(txt), 'not working')
         THEN 'Reliability & Bugs' END,
    CASE WHEN contains(lower(txt), 'support') OR contains(lower(txt), 'customer care') OR contains(lower(txt), 'help')
           OR contains(lower(txt), 'call center')
         THEN 'Customer Support' END), ''), 'General/Other')
